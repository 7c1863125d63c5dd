"""Tests for head-to-head records in races too large for a full pairwise self-join."""

import random
from datetime import date, timedelta

from formbook.dataset import RacingData
from formbook.features import rivals
from tests.building import race, race_key, result, write_tables
from tests.comparing import assert_same_rows, run_sql_definition


def build_daily_race_keys(count: int) -> list[dict]:
    return [race_key(f"{date(2015, 1, 1) + timedelta(n):%Y%m%d}") for n in range(count)]


def test_rival_records_match_sql_definition_on_skewed_data(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    keys = build_daily_race_keys(300)
    expanded_row_counts = []
    in_tile_pairs = rivals.in_tile_pairs

    def in_tile_pairs_spy(df, *args):
        expanded_row_counts.append(df.count())
        return in_tile_pairs(df, *args)

    def sample_runners() -> list[str]:
        frequent_runners = [
            "1busy",
            "9busy",
            *(f"5often{n}" for n in rng.sample(range(60), 2)),
        ]
        return frequent_runners + [
            f"{n}rare" for n in rng.sample(range(900), rng.randint(0, 9))
        ]

    results = [
        result(key, horse, rng.randrange(5))
        for key in keys
        for horse in sample_runners()
    ]
    source_dir = write_tables(tmp_path, races=map(race, keys), results=results)
    monkeypatch.setattr(rivals, "in_tile_pairs", in_tile_pairs_spy)
    starts_df = RacingData(spark, source_dir).clean_starts
    actual_df = rivals.rival_record_before_race(starts_df, ordinary_field=5)
    assert_same_rows(
        actual_df, run_sql_definition(source_dir, "rival_record_before_race")
    )
    # Expanding each frequent runner by its full race history would produce about 70,000 rows.
    assert expanded_row_counts[0] < 3 * len(results)
