"""Test that wide rows are not shuffled unnecessarily."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from chargeyard.models.staging import EVENTS
from chargeyard.operators import spread
from chargeyard.plans.build import build_warehouse
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources.files import Location
from chargeyard.sources.raw import RawTables
from chargeyard.sources.scratch import materialize
from chargeyard.sources.table import AppendTable, Table
from tests.support import assert_same_rows


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


@pytest.fixture
def writes(monkeypatch) -> list[int]:
    """Record the number of shuffles in the plan of each Parquet write."""
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        shuffle_counts.append(count_shuffles(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffle_counts


def make_hourly_rows(spark, num_rows: int):
    time_expr = "timestampadd(HOUR, id, timestamp_ntz'2026-07-01') AS time"
    return spark.range(num_rows).selectExpr("id", time_expr)


def test_scan_with_enough_parallelism_is_not_repartitioned(
    spark, tmp_path, monkeypatch
):
    def scan(num_files: int):
        spark.range(0, 1000, 1, num_files).write.mode("ignore").parquet(
            str(tmp_path / str(num_files))
        )
        return spark.read.parquet(str(tmp_path / str(num_files)))

    cores = spark.sparkContext.defaultParallelism
    assert count_shuffles(spread.repartition_scan(scan(cores), "id")) == 0
    assert spread.repartition_scan(scan(1), "id").rdd.getNumPartitions() == cores
    monkeypatch.setattr(spread, "ROW_GROUP_BYTES", 1)
    assert count_shuffles(spread.repartition_scan(scan(1), "id")) == 0


def test_large_raw_table_is_staged_in_one_shuffle(
    spark, unruly_dir, writes, monkeypatch
):
    raw = RawTables(spark, unruly_dir)
    small_warehouse = Warehouse(spark)
    large_warehouse = Warehouse(spark)
    build_warehouse(raw, small_warehouse, ["stg_sessions"])
    monkeypatch.setattr(spread, "ROW_GROUP_BYTES", 1)
    monkeypatch.setattr("chargeyard.plans.intake.SAMPLED_FROM_BYTES", 0)
    monkeypatch.setattr("chargeyard.plans.intake.SAMPLE_SHARE", 0.5)
    monkeypatch.setattr("chargeyard.sources.table.ROWS_PER_FILE", 100)
    writes.clear()
    build_warehouse(raw, large_warehouse, ["stg_sessions"])
    assert writes[0] == 1
    assert_same_rows(
        large_warehouse.get("stg_sessions"), small_warehouse.get("stg_sessions")
    )
    assert_same_rows(
        large_warehouse.quarantine(EVENTS).read(),
        small_warehouse.quarantine(EVENTS).read(),
    )


def test_skewed_key_is_not_shuffled_into_one_partition(spark, tmp_path):
    table = Table(Location(spark, tmp_path), ["id"], "time")
    df = make_hourly_rows(spark, 24)
    assert table.gather(df, lit(0), df, share=1e-4) is None


def test_already_partitioned_rows_are_written_without_shuffle(
    spark, tmp_path, writes, monkeypatch
):
    monkeypatch.setattr("chargeyard.sources.table.GATHERED_BELOW_BYTES", 0)
    source, target = (
        Table(Location(spark, tmp_path / name), ["id"], "time") for name in "ab"
    )
    source.replace(make_hourly_rows(spark, 72))
    target.replace(source.read().distinct())
    target.replace(source.read())
    assert writes == [1, 2, 0]
    assert_same_rows(target.read(), source.read())
    assert len(target.read().inputFiles()) == 3


def test_tables_and_intermediate_results_use_zstd_compression(spark, tmp_path):
    table = Table(Location(spark, tmp_path), ["id"], "time")
    df = materialize(make_hourly_rows(spark, 5))
    table.replace(df)
    files = [*df.inputFiles(), *table.read().inputFiles()]
    assert {path.split(".")[-2] for path in files} == {"zstd"}


def test_appended_batches_use_zstd_compression(spark, tmp_path):
    table = AppendTable(Location(spark, tmp_path))
    table.append(make_hourly_rows(spark, 5), "first")
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}
