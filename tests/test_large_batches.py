"""Test that large micro-batches use more tasks, not larger ones, and produce the same tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from chargeyard.operators import spread
from chargeyard.queries.sql import load_sql_statements

SQL = load_sql_statements()
BY_SIZE = "split by size while it runs"


def shuffle_tasks(rows) -> list[int | str]:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ([A-Z]+)", plan)
    return [
        BY_SIZE if origin == "REBALANCE" else int(num_tasks)
        for num_tasks, origin in exchanges
    ]


@pytest.fixture
def staging_shuffles(monkeypatch) -> list[list[int | str]]:
    """Treat every batch as large and record the shuffle task counts for each staging write."""
    monkeypatch.setattr("chargeyard.plans.intake.SAMPLED_FROM_BYTES", 0)
    monkeypatch.setattr("chargeyard.plans.intake.SAMPLE_SHARE", 0.5)
    monkeypatch.setattr("chargeyard.sources.table.ROWS_PER_FILE", 25)
    task_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        if "/stg_sessions/" in path:
            task_counts.append(shuffle_tasks(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return task_counts


def get_shuffle_partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sized_session_preserves_runtime_config(spark):
    base_session = spark.newSession()
    base_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    base_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 50
    )
    assert (
        spread.get_session_for_size(base_session, 50 * spread.SHUFFLED_BYTES_PER_TASK)
        is base_session
    )
    sized_session = spread.get_session_for_size(
        base_session, 70 * spread.SHUFFLED_BYTES_PER_TASK
    )
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    distinct_dfs = [
        session.range(9).selectExpr("id % 2").distinct()
        for session in (base_session, sized_session)
    ]
    assert list(map(shuffle_tasks, distinct_dfs)) == [[50], [70]]
