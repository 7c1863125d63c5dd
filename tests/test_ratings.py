"""Check horse ratings and jockey effects against Python reference implementations."""

from collections import defaultdict
from datetime import date
from itertools import groupby

import numpy as np
import pytest

from formbook.dataset import RacingData
from formbook.models.ratings import horse_ratings
from formbook.plans import ratings
from formbook.schemas import HORSE, JOCKEY
from tests.comparing import run_sql_definition


@pytest.fixture(scope="module")
def fields(odd_dir):
    """Return the finishers of each race with at least two finishers, in date order."""
    finishers_by_race = defaultdict(list)
    for start in (
        run_sql_definition(odd_dir, "clean_starts").sort_by("race_id").to_pylist()
    ):
        if start["finish"]:
            finishers_by_race[start["race_id"]].append(start)
    return [field for field in finishers_by_race.values() if len(field) >= 2]


def outcome(runner, rival):
    return (
        1.0
        if runner["finish"] < rival["finish"]
        else 0.5 * (runner["finish"] == rival["finish"])
    )


def quarter_start(field):
    race_date = field[0]["race_date"]
    return date(race_date.year, race_date.month - (race_date.month - 1) % 3, 1)


@pytest.mark.parametrize(
    "ordinary_field", [64, 7], ids=["rival by rival", "some by bands"]
)
def test_horse_ratings_match_elo_reference(spark, odd_dir, fields, ordinary_field):
    elo, expected = defaultdict(lambda: 1500.0), {}
    for quarter, races in groupby(fields, quarter_start):
        deltas_by_horse = defaultdict(list)
        for field in races:
            for runner in field:
                residuals = [
                    outcome(runner, rival)
                    - 1 / (1 + 10 ** ((elo[rival[HORSE]] - elo[runner[HORSE]]) / 400))
                    for rival in field
                    if rival is not runner
                ]
                deltas_by_horse[runner[HORSE]].append(32 * np.mean(residuals))
        for horse, deltas in deltas_by_horse.items():
            previous_elo, elo[horse] = elo[horse], elo[horse] + sum(deltas)
            row = (len(deltas), previous_elo, elo[horse])
            expected[horse, quarter] = pytest.approx(row, rel=1e-12)

    actual = horse_ratings(
        RacingData(spark, odd_dir).clean_starts, ordinary_field
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_jockey_effects_match_ridge_regression(spark, odd_dir, fields):
    rides = [
        (
            runner[HORSE],
            runner[JOCKEY],
            np.mean([outcome(runner, r) for r in field if r is not runner]),
        )
        for field in fields
        for runner in field
        if runner[JOCKEY]
    ]
    horses, jockeys, scores = map(np.array, zip(*rides))
    jockey_codes = np.unique(jockeys)
    design = (
        np.hstack(
            [jockeys[:, None] == jockey_codes, horses[:, None] == np.unique(horses)]
        )
        * 1.0
    )
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (scores - 0.5))

    expected = {
        code: ((jockeys == code).sum(), scores[jockeys == code].mean(), 0.5 + effect)
        for code, effect in zip(jockey_codes, effects)
    }
    actual = {
        row[0]: row[1:] for row in ratings.jockey_effects(spark, odd_dir).collect()
    }
    assert actual == {
        code: pytest.approx(row, abs=1e-8) for code, row in expected.items()
    }


@pytest.mark.parametrize(
    "query",
    [ratings.horse_ratings, ratings.jockey_effects, ratings.sire_aptitude_model],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
