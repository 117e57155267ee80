"""Test helpers for comparing results, running reference SQL and simulating job crashes."""

import io
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chargeyard.models.features import CATEGORICAL_FEATURES, FEATURES, TARGET
from chargeyard.sources.files import Location


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            source = f"read_parquet('{files}', hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {source}")
        return connection.sql(statement).to_arrow_table()


def values(df: DataFrame, *columns) -> list:
    """Collect rows as tuples, or as scalars if only one column is selected."""
    table = df.select(*columns or ["*"]).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors do not affect the order."""
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> list:
        cells = [
            (is_float, value is not None, value)
            for is_float, value in zip(float_mask, row)
        ]
        return sorted(cells, key=lambda cell: cell[0])

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _rows_match(left: Sequence, right: Sequence, tolerance: float) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _rows_match(
            actual_row, expected_row, tolerance
        ), f"{actual.schema.names}\n{actual_row}\n{expected_row}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_publishing(folder_name: str) -> Iterator[None]:
    """Simulate a crash after files are staged but before they are published under `folder_name`."""
    original_publish = Location.publish_as

    def crash_or_publish(staging: Location, target: Location) -> None:
        if f"/{folder_name}/" in target.path:
            raise SimulatedCrash(f"stopped before publishing {target}")
        original_publish(staging, target)

    with mock.patch.object(Location, "publish_as", crash_or_publish):
        yield


def make_feature_rows(spark, num_rows: int) -> DataFrame:
    """Build a feature table with five stations, two station types and four pricing tiers."""
    numeric_columns = [
        TARGET,
        *(name for name in FEATURES if name not in CATEGORICAL_FEATURES),
    ]
    return spark.range(num_rows).selectExpr(
        "concat('S', id % 5) AS station_id",
        "timestampadd(MINUTE, 15 * id, timestamp_ntz'2026-07-01') AS timestamp_15min",
        "concat('type', id % 2) AS station_type",
        "concat('tier', id % 4) AS pricing_tier",
        *[
            f"double(id * {step} % 101) AS {name}"
            for step, name in enumerate(numeric_columns, start=1)
        ],
    )
