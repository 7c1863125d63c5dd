"""End-to-end tests for the pipeline from extraction to prediction and live odds processing."""

import uuid
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from formbook.schemas import HORSE
from formbook.streaming.ledger import BetLedger, bet_ledger_seasons
from tests.building import build_arrow_table, race, race_key, result
from tests.conftest import Stopped

LATEST_QUOTES_SQL = """
-- uses: clean_starts
SELECT race_id, ketto_toroku_bango, quoted_at, tenths / 10 AS live_odds
FROM clean_starts JOIN (
    SELECT kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id,
        quoted_at, tick_id,
        try_cast(regexp_extract(umaban, '^ *([+]?[0-9]+) *$', 1) AS INT) AS horse_number,
        try_cast(regexp_extract(tansho_odds, '^ *([+]?[0-9]+) *$', 1) AS INT) AS tenths
    FROM odds_ticks
) USING (race_id, horse_number)
WHERE tenths > 0 AND race_date > '2021-12-31'
QUALIFY row_number() OVER (
    PARTITION BY race_id, ketto_toroku_bango ORDER BY quoted_at DESC, tick_id DESC
) = 1
"""


def list_version_files(base_dir: Path) -> set[Path]:
    return set(base_dir.glob("*/versions/*.json"))


def test_ledger_resettles_bets_on_odds_or_result_updates(
    spark, tmp_path, stop_at_publication
):
    # With no training data, the model assigns equal probability to each quoted runner in a race.
    race_2022 = race_key("20220601")
    race_2023 = race_key("20230601")
    output_dir = str(tmp_path / "out")
    runners = {
        horse: (race_2022 if horse in "AB" else race_2023, str(n))
        for n, horse in enumerate("ABCDEF", start=1)
    }
    starts = [
        result(key, horse, 0, umaban=number) for horse, (key, number) in runners.items()
    ]
    landing_dir = tmp_path / "landing"
    base_time = datetime(2023, 6, 1, 12, tzinfo=timezone.utc)
    for name in ("odds_ticks", "result_updates"):
        (landing_dir / f"{name}.parquet").mkdir(parents=True)
    for name, rows in {
        "races": map(race, (race_2022, race_2023)),
        "results": starts,
        "pedigree": [],
    }.items():
        pq.write_table(build_arrow_table(name, rows), landing_dir / f"{name}.parquet")

    def build_tick(minute: int, horse: str, odds: float) -> dict:
        key, number = runners[horse]
        event_fields = {
            "tick_id": 100 * minute + int(number),
            "quoted_at": base_time.replace(minute=minute),
        }
        return result(key, horse, 0, odds, umaban=number, **event_fields)

    def build_update(
        minute: int, horse: str, finish: int, odds: float, change_kind: str = "U"
    ) -> dict:
        key, number = runners[horse]
        event_fields = {
            "update_id": 100 * minute + int(number),
            "issued_at": base_time.replace(minute=minute),
        }
        return result(key, horse, finish, odds, change_kind=change_kind, **event_fields)

    def run_ledger(**feeds: list[dict]) -> tuple[dict, list]:
        for name, rows in feeds.items():
            pq.write_table(
                build_arrow_table(name, rows),
                landing_dir / f"{name}.parquet" / uuid.uuid4().hex,
            )
        bets = BetLedger(spark, str(landing_dir), output_dir).run().collect()
        seasons_df = bet_ledger_seasons(spark, output_dir).select(
            "staked", "returned", "reaches_goal"
        )
        return {row[HORSE]: tuple(row[4:]) for row in bets}, list(
            map(tuple, seasons_df.collect())
        )

    quotes = [
        build_tick(5, *quote) for quote in zip("ABCDE", (3.0, 1.5, 4.0, 4.0, 9.0))
    ]
    updates = [
        build_update(9, "A", 1, 2.5),
        build_update(9, "B", 1, 1.5),
        build_update(9, "C", 1, 3.0),
    ]
    assert run_ledger(
        odds_ticks=quotes, result_updates=[*updates, build_update(9, "F", 0, 7.0)]
    ) == (
        {
            "A": (100, "won", 2.5, 2.5, 150),
            "B": (0, "won", 1.5, 1.5, 0),
            "C": (100, "won", 3.0, 3.0, 200),
            **dict.fromkeys("DE", (100, "open", None, None, None)),
        },
        [(100, 250, True), (100, 300, True)],
    )

    # With a fourth runner, odds of 4 are no longer a value bet. Duplicate and stale events are ignored.
    quotes += [build_tick(6, "F", 8.0), build_tick(1, "A", 1.1)]
    updates += [
        build_update(20, "A", 2, 2.5),
        build_update(1, "B", 0, 0, "D"),
        build_update(9, "D", 1, 0),
    ]
    updates += [build_update(30, "E", 1, 9.0, "D"), build_update(9, "E", 1, 9.0)]
    stop_at_publication(5)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_ledger(odds_ticks=quotes, result_updates=updates)
    assert run_ledger() == (
        {
            "A": (100, "lost", 2.5, 0, -100),
            "B": (0, "won", 1.5, 1.5, 0),
            "C": (0, "won", 3.0, 3.0, 0),
            "D": (0, "open", None, None, None),
            "E": (100, "void", None, 1, 0),
            "F": (100, "lost", 7.0, 0, -100),
        },
        [(100, 0, False), (100, 0, False)],
    )
