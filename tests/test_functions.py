"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from formbook.functions import keys, labels, pace, parsing, returns
from formbook.periods import YearRange, parse_race_day


@pytest.fixture
def check(spark):
    def check(expression, schema, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        values = (
            spark.createDataFrame(rows, schema).coalesce(1).select(expression).collect()
        )
        assert dict(zip(cases, (value for (value,) in values))) == cases

    return check


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_int(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "0012": 12,
        " 12 ": 12,
        "+7": 7,
        "-3": -3,
        "00": 0,
        "0002147483647": 2**31 - 1,
    }
    # Synthetic malformed values.
    malformed = [
        None,
        "",
        "  ",
        "----",
        "1.5",
        "1.",
        "NaN",
        "０１",
        "1 2",
        "+",
        "2147483648",
        "1e2",
    ]
    malformed += [f"{c}1" for c in "\t\n\x00\x1f\x7f　"] + [
        f"1{c}" for c in "\t\n\x00\x7f\x85L"
    ]
    check(parsing.parse_int("text"), "text string", valid | dict.fromkeys(malformed))


def test_parse_positive_int(check):
    cases = {"01": 1, "00": None, "-1": None, "x": None, None: None}
    check(parsing.parse_positive_int("text"), "text string", cases)


def test_clock_seconds(check):
    check(
        parsing.clock_seconds("n"),
        "n int",
        {1345: 94.5, 572: 57.2, 3000: 180.0, None: None},
    )


def test_tenths_conversion_round_trips(spark):
    round_tripped = parsing.to_tenths(parsing.from_tenths("id"))
    tenths = spark.range(0, 2**31, 9973).union(spark.range(10_000))
    assert tenths.filter(round_tripped != F.col("id")).isEmpty()


def test_race_date(check):
    invalid_dates = [
        ("2023", "0229"),
        ("2023", "1301"),
        ("2023", "101"),
        ("23", "0101"),
    ]
    invalid_dates += [("0000", "0101")]
    invalid_dates += [
        ("2023", "0101\n"),
        ("２０２３", "0101"),
        (None, "0101"),
        ("2023", None),
    ]
    cases = {("2024", "0229"): date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    check(keys.race_date(), "kaisai_nen string, kaisai_tsukihi string", cases)


def test_known_ids(check):
    cases = {
        "0001": True,
        "　": True,
        "0 0": False,
        "000": False,
        "": False,
        None: False,
    }
    check(keys.is_known("id"), "id string", cases)


def test_going_code_depends_on_track_type(check):
    schema = (
        "track_code string, babajotai_code_shiba string, babajotai_code_dirt string"
    )
    expected = {
        "10": "芝 t",
        "24": "ダート d",
        "52": "その他 d",
        " 1": "その他 d",
        None: "その他 d",
    }
    cases = {(code, "t", "d"): label for code, label in expected.items()}
    check(F.concat_ws(" ", labels.track_type(), labels.going_code()), schema, cases)


def test_track_condition(check):
    cases = {
        "0": "未設定",
        "1": "良",
        "2": "稍重",
        "3": "重",
        "4": "不良",
        "9": None,
        None: None,
    }
    check(labels.track_condition(), "baba_jotai string", cases)


def test_course_name(check):
    cases = {
        "01": "札幌",
        "05": "東京",
        "10": "小倉",
        "5": None,
        "30": None,
        None: None,
    }
    check(labels.course_name(), "keibajo_code string", cases)


def test_distance_category_upper_bounds_are_inclusive(check):
    cases = {
        1: "短距離",
        1400: "短距離",
        1401: "中距離",
        2000: "中距離",
        2001: "長距離",
        10000: "長距離",
    }
    check(
        labels.distance_category(),
        "distance int",
        cases | dict.fromkeys([0, -5, 10001, None]),
    )


def test_outcome_flags(check):
    cases = {
        (1, 1): [1, 1, 0],
        (0, 1): [0, 1, 1],
        (4, 5): [0, 0, 1],
        (None, 1): [0, 0, 0],
    }
    check(
        F.array(*returns.outcome_flags().values()), "finish int, popularity int", cases
    )


def test_running_style(check):
    cases = {
        (3, None, None, None): "先行",
        (4, 5, 2, 14): "差し",
        (4, 5, 2, 15): "追込",
        (4, 5, 2, 0): "不明",
        (None, 5, 2, 14): "不明",
        (4, 2**31 - 1, -1, 10): "差し",
    }
    check(
        pace.running_style(),
        "corner1 int, corner4 int, finish int, field_size int",
        cases,
    )


def test_pace_type(check):
    cases = {
        (2.99, 6): "スロー",
        (3.0, 6): "ハイ",
        (None, 6): "不明",
        (2.0, None): "不明",
    }
    check(pace.pace_type("mean", "size"), "mean double, size int", cases)


def test_grade_performance(check):
    cases = {0: "好走", 3: "好走", 4: "凡走", 5: "凡走", 6: "大敗", None: "不明"}
    check(pace.grade_performance("finish"), "finish int", cases)


def test_average_run_with_pace_advantage_is_neutral(check):
    cases = {
        ("有利", "凡走"): "中立",
        ("不利", "凡走"): "展開不利→凡走",
        (None, "不明"): "中立",
    }
    check(
        pace.pace_pattern("advantage", "grade"), "advantage string, grade string", cases
    )


def test_repeater_level_upper_bounds_are_inclusive(check):
    levels = {
        (0, 3): "WEAK",
        (1, 10): "WEAK",
        (3, 20): "AVERAGE",
        (1, 4): "GOOD",
        (1, 3): "STRONG",
    }
    cases = {record: f"{level}_REPEATER" for record, level in levels.items()}
    check(
        returns.repeater_level(returns.percent("wins", "runs")),
        "wins int, runs int",
        cases,
    )


def test_roi_is_identical_for_equal_return_ratios(check):
    cases = {(11 * bets, bets): 110.0 for bets in range(1, 200)} | {(0, 0): None}
    check(returns.roi(), "win_tenths long, race_count long", cases)


def test_year_ranges():
    assert YearRange.parse("2010-2023") == YearRange(2010, 2023)
    assert YearRange.parse("2023").steps(5) == [YearRange(2023, 2023)]
    assert list(map(str, YearRange(2010, 2017).steps(5))) == ["2010-2015", "2015-2017"]


@pytest.mark.parametrize(
    "text", ["2023-2010", "10-23", "2010..2023", "2010-2023\n", ""]
)
def test_malformed_year_ranges_are_rejected(text):
    with pytest.raises(ValueError):
        YearRange.parse(text)


@pytest.mark.parametrize("year", ["2010", 2010.0, True, None])
def test_years_must_be_integers(year):
    with pytest.raises(ValueError):
        YearRange(year, 2023)


@pytest.mark.parametrize("text", ["20230230", "2023-01-01", "202311"])
def test_invalid_race_days_are_rejected(text):
    with pytest.raises(ValueError):
        parse_race_day(text)
