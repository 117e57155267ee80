"""Diagnostics for rows and keys that fail data tests, and sessions missing from the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from chargeyard.functions.clock import (
    MINUTES_PER_DAY,
    SLOT_MINUTES,
    add_minutes,
    interval_index,
)
from chargeyard.functions.numbers import zero_if_null
from chargeyard.models import SLOT
from chargeyard.models.sessions import (
    LONGEST_MINUTES,
    SESSION_GROUP_KEY,
    SHORTEST_MINUTES,
    completed_sessions,
    session_boundaries,
    split_starts_and_ends,
)
from chargeyard.models.staging import END, EVENTS, HEARTBEAT, START
from chargeyard.operators.groups import join_sharded
from chargeyard.quality.data_tests import DATA_TESTS
from chargeyard.sources.scratch import materialize


def failing_events(events: DataFrame) -> DataFrame:
    """Return one row per staged event and failed column value test."""
    failures = [
        when(test.offends(col(test.column)), f"{test.column}_{test.name}")
        for test in DATA_TESTS
        if test.model == EVENTS.staged_table and test.offends
    ]
    failed_test = explode(array(*failures)).alias("failed_test")
    return events.select(*EVENTS.key, failed_test, "_kafka_offset").dropna(
        subset="failed_test"
    )


def duplicate_session_keys(sessions: DataFrame) -> DataFrame:
    """Find session ids with multiple fact rows, which would double-count revenue if joined on."""
    return (
        sessions.groupBy("session_id")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("station_id").alias("stations"),
            count_distinct("station_id", "session_start").alias("starts"),
            count_distinct("station_id", "session_end").alias("ends"),
            F.sum("energy_kwh").alias("energy_kwh"),
        )
        .filter("fact_rows > 1")
    )


def orphan_stations(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize events, sessions and energy for station ids missing from the registry."""
    orphan_events = materialize(
        events.dropna(subset="station_id").join(stations, "station_id", "left_anti")
    )
    event_stats = orphan_events.groupBy("station_id").agg(
        count("*").alias("events"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    session_stats = (
        completed_sessions(session_boundaries(orphan_events))
        .groupBy("station_id")
        .agg(count("*").alias("sessions"), F.sum("energy_kwh").alias("energy_kwh"))
    )
    return event_stats.join(session_stats, "station_id", "left").fillna(
        0, ["sessions", "energy_kwh"]
    )


def range_violations(events: DataFrame, utilization: DataFrame) -> DataFrame:
    """Find negative energy values, out-of-range durations and utilization outside 0 to 100.

    Every start/end pair with too short or too long a duration produces a row, so unlike the
    session fact table, this must evaluate all of a session's pairs.
    """
    starts, ends = split_starts_and_ends(session_boundaries(events))
    starts = starts.select(*SESSION_GROUP_KEY, "session_start", "start_minute")
    duration_minutes = col("end_minute") - col("start_minute")
    energy = col("energy_kwh")
    invalid_duration = ~duration_minutes.between(SHORTEST_MINUTES, MINUTES_PER_DAY)
    negative_energy = duration_minutes.between(SHORTEST_MINUTES, LONGEST_MINUTES) & (
        energy < 0
    )
    session_violations = (
        join_sharded(starts, ends, SESSION_GROUP_KEY)
        .filter(invalid_duration | negative_energy)
        .select(
            when(invalid_duration, "duration_out_of_range")
            .otherwise("negative_energy")
            .alias("rule"),
            *SESSION_GROUP_KEY,
            col("session_start").alias("period_start"),
            col("session_end").alias("period_end"),
            when(invalid_duration, duration_minutes.cast("double"))
            .otherwise(energy)
            .alias("observed"),
        )
    )
    slot_violations = utilization.filter(
        ~col("utilization_pct").between(0, 100)
    ).select(
        lit("utilization_out_of_range").alias("rule"),
        "station_id",
        col(SLOT).alias("period_start"),
        add_minutes(SLOT, SLOT_MINUTES).alias("period_end"),
        col("utilization_pct").alias("observed"),
    )
    return session_violations.unionByName(slot_violations, allowMissingColumns=True)


def reconcile_sessions(events: DataFrame) -> DataFrame:
    """Return every session in the events with its fact row count and reconciliation outcome.

    Fact rows are counted without materializing them, by multiplying each minute's starts by the
    ends within the following day. A session therefore needs one row per minute containing a start
    or end, regardless of its event count.
    """
    event_type = col("event_type")
    count_columns = {"starts": START, "heartbeats": HEARTBEAT, "ends": END}
    minute = when(
        event_type.isin(START, END), interval_index("event_timestamp", minutes=1)
    )
    counts_by_minute = (
        events.dropna(subset=SESSION_GROUP_KEY)
        .groupBy(*SESSION_GROUP_KEY, minute.alias("minute"))
        .agg(
            *[
                count_if(event_type == value).alias(name)
                for name, value in count_columns.items()
            ]
        )
    )

    def count_ends_through(offset_minutes: int) -> Column:
        window = Window.partitionBy(*SESSION_GROUP_KEY).orderBy("minute")
        return F.sum("ends").over(
            window.rangeBetween(Window.unboundedPreceding, offset_minutes)
        )

    matching_ends = count_ends_through(LONGEST_MINUTES) - count_ends_through(
        SHORTEST_MINUTES - 1
    )
    pair_count = when(col("minute").isNotNull(), col("starts") * matching_ends)
    starts = col("starts")
    ends = col("ends")
    fact_rows = col("fact_rows")
    outcome = (
        when(fact_rows == 1, "complete")
        .when(fact_rows > 1, "ambiguous")
        .when((starts == 0) & (ends == 0), "no_start_no_end")
        .when(starts == 0, "no_start")
        .when(ends == 0, "no_end")
        .otherwise("bad_duration")
    )
    return (
        counts_by_minute.withColumn("fact_rows", zero_if_null(pair_count))
        .groupBy(*SESSION_GROUP_KEY)
        .agg(*[F.sum(name).alias(name) for name in (*count_columns, "fact_rows")])
        .withColumn("outcome", outcome)
    )
