"""Data quality checks, diagnostics, and the nightly job gated by those checks."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chargeyard.forecast.model import BoostingParams
from chargeyard.models.enrichment import FEEDS, align_conditions
from chargeyard.models.staging import EVENTS, RECORD_SPECS
from chargeyard.models.utilization import station_utilization
from chargeyard.plans.build import build_warehouse
from chargeyard.plans.catalog import LOOKUPS
from chargeyard.plans.daily import TRAINING_COLUMNS, DailyRun
from chargeyard.plans.warehouse import Warehouse, open_tables
from chargeyard.quality import diagnostics, freshness
from chargeyard.quality.data_tests import TESTED_MODELS, run_data_tests
from chargeyard.queries import LAST_NIGHTLY_RUN, NIGHTLY_CUTOFFS
from chargeyard.queries.loads import Cutoffs
from chargeyard.sources.raw import RawTables
from chargeyard.sources.scratch import materialize
from chargeyard.sources.table import LOAD_NO


def raw_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Check whether each raw table received rows in the six hours before ``as_of``."""
    raw = RawTables(spark, data_dir)
    tables = {spec.raw_table: raw[spec.raw_table] for spec in RECORD_SPECS}
    return freshness.freshness(tables, as_of)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations whose events arrive more than two hours or two days late."""
    return freshness.late_events(
        EVENTS.parse(RawTables(spark, data_dir)[EVENTS.raw_table])
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in the weather and price feeds."""
    tables = open_tables(spark, data_dir)
    gaps = [freshness.feed_gaps(feed, tables[feed.kind.staged_table]) for feed in FEEDS]
    return reduce(DataFrame.union, gaps)


def aligned_feed_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with weather and prices, including readings timestamped late in their interval."""
    tables = open_tables(spark, data_dir)
    return align_conditions(tables["stg_sessions"], *(tables[name] for name in LOOKUPS))


def data_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations for every declared data test, building the tables first if any is missing."""
    warehouse = Warehouse(spark, data_dir)
    if not all(warehouse.table(name).exists for name in TESTED_MODELS):
        warehouse = Warehouse(spark)
        build_warehouse(RawTables(spark, data_dir), warehouse, TESTED_MODELS)
    return run_data_tests(warehouse.tables())


def dq_failing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged events that fail not-null or accepted-value tests."""
    return diagnostics.failing_events(open_tables(spark, data_dir)["stg_sessions"])


def dq_duplicate_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate session ids in the session fact table."""
    return diagnostics.duplicate_session_keys(
        open_tables(spark, data_dir)["completed_sessions"]
    )


def dq_orphan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids that appear in events but are missing from the registry."""
    tables = open_tables(spark, data_dir)
    return diagnostics.orphan_stations(tables["stg_sessions"], tables["dim_station"])


def dq_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative energy values, invalid durations and utilization outside 0 to 100."""
    tables = open_tables(spark, data_dir)
    events = tables.get("stg_sessions")
    utilization = tables.get("station_utilization")
    if events is None:
        required_columns = [*EVENTS.key, "power_kw", "energy_kwh_cumulative"]
        null_columns = {
            name: lit(None)
            for name in EVENTS.content_columns
            if name not in required_columns
        }
        events = materialize(
            tables["stg_sessions"].select(required_columns)
        ).withColumns(null_columns)
    if utilization is None:
        utilization = station_utilization(events, tables["dim_station"])
    return diagnostics.range_violations(events, utilization)


def session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every session in the events, with the reason for any exclusion from the fact table."""
    return diagnostics.reconcile_sessions(open_tables(spark, data_dir)["stg_sessions"])


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = LAST_NIGHTLY_RUN,
    retry_wait: timedelta = timedelta(0),
) -> DataFrame:
    """Run the nightly job and return each task's status. A failed data test blocks training."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = DailyRun(raw, warehouse, as_of, retry_wait=retry_wait)
    job.run()
    return job.status().drop(*TRAINING_COLUMNS)


def daily_run_quarantined(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = LAST_NIGHTLY_RUN,
    retry_wait: timedelta = timedelta(0),
) -> DataFrame:
    """Run the nightly job, quarantining invalid rows first so that they do not block training."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = DailyRun(raw, warehouse, as_of, screened=True, retry_wait=retry_wait)
    job.run()
    return job.status().drop(*TRAINING_COLUMNS)


def daily_run_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    nights: Cutoffs = (*NIGHTLY_CUTOFFS, LAST_NIGHTLY_RUN),
    retry_wait: timedelta = timedelta(0),
    patience: int = 30,
) -> DataFrame:
    """Run each night's job incrementally with quarantine enabled, and return each task's status.

    Each run processes the rows loaded before its cutoff; the last processes all remaining rows.
    Training stops early after ``patience`` trees with no improvement in holdout error.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reports = []
    for load_no, as_of in enumerate(nights, start=1):
        job = DailyRun(
            raw,
            warehouse,
            as_of,
            screened=True,
            incremental=True,
            retry_wait=retry_wait,
            boosting=BoostingParams(patience=patience),
            until=as_of if load_no < len(nights) else None,
        )
        job.run()
        reports.append(job.status().select(lit(load_no).alias(LOAD_NO), "*"))
    return reduce(DataFrame.union, reports)
