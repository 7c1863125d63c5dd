"""Test the five main feature tables on four races of six horses, small enough to verify by hand."""

import pytest

from formbook.features import pace, returns
from formbook.features.starts import build_typed_starts
from formbook.schemas import HORSE, MissingColumnsError
from formbook.sources.extracts import extract_pedigree, extract_races, extract_results
from tests.building import build_dataframe, race, race_key, result

# Date, course, distance, track code, turf going and dirt going.
RACES = [
    ("20200105", "05", "1400", "11", "1", "3"),
    ("20200202", "05", "1200", "11", "1", "0"),
    ("20200301", "05", "1400", "17", "3", "1"),
    ("20200405", "30", "2000", "23", "0", "2"),
]
# Per horse and race: positions at the first corner, last corner and finish, odds and betting rank.
RUNS = {
    "H1": [
        "01/01/01/0025/01",
        "01/01/06/0020/01",
        "01/01/01/0060/03",
        "01/01/02/0020/01",
    ],
    "H2": [
        "02/02/02/0040/02",
        "02/02/04/0035/02",
        "02/02/00/----/02",
        "02/02/03/0050/03",
    ],
    "H3": [
        "03/03/04/0080/03",
        "03/03/02/0090/04",
        "03/03/06/0100/04",
        "03/03/04/0150/05",
    ],
    "H4": [
        "04/06/03/0120/04",
        "04/05/01/0055/03",
        "04/04/02/0022/01",
        "04/04/05/0030/02",
    ],
    "H5": [
        "05/04/05/0200/05",
        "05/04/03/0180/05",
        "05/05/03/0150/05",
        "05/06/01/0125/04",
    ],
    "H6": [
        "06/05/06/0500/06",
        "  /06/05/0600/06",
        "06/06/04/0400/06",
        "06/05/06/0450/06",
    ],
}
RUN_COLUMNS = (
    "corner_01_tsuka_juni",
    "corner_04_tsuka_juni",
    "kakutei_chakujun",
    "tansho_odds",
    "tansho_ninkijun",
)
SIRES = {"H1": "SA", "H2": "SA", "H3": "SB", "H4": "SB", "H5": "SB"}


@pytest.fixture(scope="module")
def races(spark):
    columns = ("kyori", "track_code", "babajotai_code_shiba", "babajotai_code_dirt")
    rows = [
        race(race_key(day, course), shusso_tosu="06", **dict(zip(columns, conditions)))
        for day, course, *conditions in RACES
    ]
    return extract_races(build_dataframe(spark, "races", rows))


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        result(
            race_key(day, course), horse, 0, **dict(zip(RUN_COLUMNS, run.split("/")))
        )
        for horse, runs in RUNS.items()
        for (day, course, *_), run in zip(RACES, runs)
    ]
    return extract_results(build_dataframe(spark, "results", rows))


@pytest.fixture(scope="module")
def pedigree(spark):
    rows = [
        {HORSE: h, "ketto_joho_01a": s, "ketto_joho_01b": f"{s}  "}
        for h, s in SIRES.items()
    ]
    return extract_pedigree(build_dataframe(spark, "pedigree", rows))


@pytest.fixture(scope="module")
def starts(races, results):
    return build_typed_starts(races, results)


def collect_rounded_rows(df, *columns):
    rows = df.select(*columns).collect()
    return [
        tuple(round(v, 2) if isinstance(v, float) else v for v in row) for row in rows
    ]


def test_sire_track_roi_is_sorted_by_roi_descending(starts, pedigree):
    df = returns.sire_track_roi(starts, pedigree, min_races=1)
    metrics = ("race_count", "win_count", "win_odds_sum", "avg_popularity", "roi")
    assert collect_rounded_rows(
        df, "sire_name", "track_type", "track_condition", *metrics
    ) == [
        ("SB", "ダート", "稍重", 3, 1, 12.5, 3.67, 416.67),
        ("SA", "芝", "重", 2, 1, 6, 2.5, 300),
        ("SB", "芝", "良", 6, 1, 5.5, 4, 91.67),
        ("SA", "芝", "良", 4, 1, 2.5, 1.5, 62.5),
        ("SA", "ダート", "稍重", 2, 0, 0, 2, 0),
        ("SB", "芝", "重", 3, 0, 0, 3.33, 0),
    ]


def test_horse_course_roi_excludes_regional_courses(starts):
    df = returns.horse_course_roi(starts)
    assert collect_rounded_rows(
        df, HORSE, "race_count", "roi", "avg_win_odds", "repeater_level"
    ) == [
        ("H1", 3, 283.33, 4.25, "STRONG_REPEATER"),
        ("H4", 3, 183.33, 5.5, "STRONG_REPEATER"),
        *((horse, 3, 0, 0, "WEAK_REPEATER") for horse in ("H2", "H3", "H5", "H6")),
    ]


def test_jockey_course_odds_min_rides_is_inclusive(starts):
    df = returns.jockey_course_odds(starts, min_rides=3)
    assert collect_rounded_rows(df, "ride_count", "roi") == [
        (3, 283.33),
        (3, 183.33),
        *[(3, 0)] * 4,
    ]
    assert returns.jockey_course_odds(starts, min_rides=4).isEmpty()


def test_global_scope_sums_win_odds_across_all_groups(starts, pedigree):
    horses_df = returns.horse_course_roi(starts, win_odds_scope="global")
    assert (
        collect_rounded_rows(horses_df, "win_odds_sum", "roi") == [(26.5, 883.33)] * 6
    )
    sires_df = returns.sire_track_roi(starts, pedigree, 1, win_odds_scope="global")
    assert collect_rounded_rows(sires_df, "win_odds_sum") == [(26.5,)] * 6
    pace_df = pace.pace_disadvantage(starts, with_outcomes=True)
    assert (
        collect_rounded_rows(
            pace.pace_pattern_scores(pace_df, "global"), "win_odds_sum"
        )
        == [(26.5,)] * 6
    )
    with pytest.raises(ValueError, match="win_odds_scope"):
        returns.horse_course_roi(starts, win_odds_scope="everything")


def test_pace_rows_are_sorted_by_horse_and_date(starts):
    rows = collect_rounded_rows(pace.pace_disadvantage(starts), *pace.PACE_COLUMNS)
    assert [row[5] for row in rows[:4]] == ["スロー", "ハイ", "スロー", "ハイ"]
    assert [f"{row[4]} {row[6]} {row[9]}" for row in rows] == [
        *(
            "先行 有利 中立",
            "先行 不利 展開有利→好走",
            "先行 有利 展開不利→大敗",
            "先行 不利 展開有利→好走",
        ),
        *(
            "先行 有利 中立",
            "先行 不利 展開有利→好走",
            "先行 有利 展開不利→凡走",
            "先行 不利 展開有利→好走",
        ),
        *(
            "先行 有利 中立",
            "先行 不利 中立",
            "先行 有利 展開不利→好走",
            "先行 不利 展開有利→大敗",
        ),
        *(
            "差し 不利 中立",
            "差し 有利 展開不利→好走",
            "差し 不利 展開有利→好走",
            "追込 中立 展開不利→好走",
        ),
        *(
            "追込 中立 中立",
            "追込 中立 中立",
            "差し 不利 中立",
            "差し 有利 展開不利→好走",
        ),
        *(
            "追込 中立 中立",
            "不明 中立 中立",
            "差し 不利 中立",
            "追込 中立 展開不利→凡走",
        ),
    ]


def test_require_previous_excludes_first_starts(starts):
    assert pace.pace_disadvantage(starts, require_previous=True).count() == 18


def test_pattern_scores(starts):
    scores_df = pace.pace_pattern_scores(
        pace.pace_disadvantage(starts, with_outcomes=True)
    )
    count_columns = ("race_count", "win_count", "top3_count", "over_popularity_count")
    assert collect_rounded_rows(
        scores_df, "prev_pattern", *count_columns, "win_odds_sum", "roi", "score"
    ) == [
        ("中立", 11, 1, 6, 6, 2.5, 22.73, -3.41),
        ("展開不利→凡走", 2, 0, 1, 1, 0, 0, -5),
        ("展開不利→大敗", 1, 1, 1, 1, 6, 600, 30),
        ("展開不利→好走", 4, 2, 2, 2, 18, 450, 17.5),
        ("展開有利→大敗", 1, 0, 0, 1, 0, 0, 0),
        ("展開有利→好走", 5, 0, 3, 0, 0, 0, -10),
    ]


def test_pattern_scores_report_missing_outcome_columns(starts):
    with pytest.raises(MissingColumnsError, match="finish, odds, popularity"):
        pace.pace_pattern_scores(pace.pace_disadvantage(starts))


def test_roi_tables_report_missing_input_columns(races, results, starts, pedigree):
    with pytest.raises(MissingColumnsError, match="kyori, track_code"):
        build_typed_starts(races.drop("kyori", "track_code"), results)
    with pytest.raises(MissingColumnsError, match="pedigree: sire_id"):
        returns.sire_track_roi(starts, pedigree.drop("sire_id"))
