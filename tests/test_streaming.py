"""Check that streaming output is independent of batching, arrival order and restarts."""

import os
import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formbook.schemas import SCHEMAS
from formbook.sources.parquet import read_table
from formbook.streaming import odds
from tests.comparing import run_sql

FEEDS = ("results", "result_updates", "odds_ticks")


@pytest.fixture
def landing(odd_dir, tmp_path) -> Path:
    """Create a landing directory with complete lookup tables and empty feed directories."""
    for name in SCHEMAS:
        table_dir = tmp_path / "landing" / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        if name not in FEEDS:
            pq.write_table(
                pq.read_table(f"{odd_dir}/{name}.parquet"), table_dir / "all.parquet"
            )
    return tmp_path / "landing"


def write_feed_files(
    source_dir: str, landing_dir: Path, start: float, end: float, age_days: int = 0
) -> None:
    """Write one file per feed with the rows between the fractional offsets `start` and `end`."""
    for name in FEEDS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        batch = table[int(start * len(table)) : int(end * len(table))]
        path = landing_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(batch, path)
        mtime = time.time() - age_days * 86_400
        os.utime(path, (mtime, mtime))


def test_every_tick_is_aggregated_or_quarantined(spark, odd_dir, tmp_path):
    job = odds.OddsWindows(spark, odd_dir, str(tmp_path))
    (aggregated_count,) = job.run().agg(F.sum("tick_count")).first()
    quarantined_counts = dict(job.set_aside.read().groupBy("reason").count().collect())
    assert set(quarantined_counts) == {"late", "unreadable"}
    assert list(
        tmp_path.rglob("*.changelog")
    ), "state is checkpointed by RocksDB changelog"
    distinct_tick_count = run_sql(
        odd_dir, "SELECT DISTINCT tick_id FROM odds_ticks"
    ).num_rows
    assert aggregated_count + sum(quarantined_counts.values()) == distinct_tick_count
