"""Recomputation scope for results that use a lookback window over each station's rows."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from chargeyard.sources.files import Location
from chargeyard.sources.scratch import materialize
from chargeyard.sources.table import Table

_SPAN_KEY = ["station_id", "period"]


def _filter_to_spans(df: DataFrame, table: Table, spans: DataFrame) -> DataFrame:
    with_period = df.withColumn("period", table.period())
    return with_period.join(spans, _SPAN_KEY, "left_semi").select(df.columns)


@dataclass(frozen=True)
class HistoryScope:
    # The (station, period) pairs to recompute, and their distinct periods.
    spans: DataFrame
    periods: set[int]
    # The slot rows needed to recompute them.
    history: DataFrame

    def restrict(self, df: DataFrame, table: Table) -> DataFrame:
        """Filter rows for ``table`` to the spans that must be recomputed."""
        return _filter_to_spans(df, table, self.spans)


def _row_counts(slots: Table) -> DataFrame:
    """Return row counts per station and period, syncing their sidecar table with ``slots``."""
    location = Location(slots.location.spark, f"{slots.location}_counts")
    table = Table(location, ["station_id", "counted"])

    def count_rows(periods: Collection[int] | None) -> DataFrame:
        grouped = slots.read(periods).groupBy(
            "station_id", slots.period().alias("counted")
        )
        return grouped.agg(count("*").alias("rows"))

    if table.exists and table.load_no == slots.load_no - 1:
        is_stale = col("counted").isin(list(slots.changed_periods))
        table.merge(
            count_rows(slots.changed_periods),
            slots.load_no,
            within=lambda df: df.filter(is_stale),
        )
    elif table.load_no != slots.load_no:
        table.replace(count_rows(None), slots.load_no)
    return table.read().withColumnRenamed("counted", "period")


def compute_history_scope(
    slots: Table, changed_slots: DataFrame, rows_back: int
) -> HistoryScope:
    """Compute the scope affected by changed slots, given a lookback of ``rows_back`` rows.

    A change affects the next ``rows_back`` rows and needs as many preceding rows as input. A
    station can be idle for any length of time, so the scope is derived from its stored row counts.
    """
    span_cols = ["station_id", slots.period().alias("period")]
    changed_spans = (
        changed_slots.select(*span_cols).distinct().withColumn("touched", lit(True))
    )
    counts = _row_counts(slots).join(changed_spans, "station_id", "left_semi")

    # Each span covers the row offsets [start, end) within its station.
    window = Window.partitionBy("station_id")
    asc_window = window.orderBy("period")
    desc_window = window.orderBy(desc("period"))
    start = col("end") - col("rows")
    end = col("end")
    rows_since_change = start - F.max(when(col("touched"), end)).over(asc_window)
    rows_until_change = F.min(when(col("touched"), start)).over(desc_window) - end
    required_spans = materialize(
        counts.join(changed_spans, _SPAN_KEY, "full")
        .fillna({"rows": 0})
        .withColumn("end", F.sum("rows").over(asc_window))
        .withColumns(
            {
                "redo": rows_since_change < rows_back,
                "read": rows_until_change < rows_back,
            }
        )
        .filter("redo OR read")
        .select(*_SPAN_KEY, "redo")
    )
    # Safe to collect: at most three rows per calendar period.
    periods = required_spans.select("period", "redo").distinct().collect()
    return HistoryScope(
        spans=required_spans.filter("redo"),
        periods={row.period for row in periods if row.redo},
        history=_filter_to_spans(
            slots.read({row.period for row in periods}), slots, required_spans
        ),
    )
