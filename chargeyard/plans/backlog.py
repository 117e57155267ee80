"""Backlog ingestion from the message topic and landing folder, via raw tables, to the warehouse."""

import logging

from pyspark.sql import DataFrame

from chargeyard.plans.incremental import IncrementalLoad
from chargeyard.plans.nightly import run_incremental_load
from chargeyard.plans.steps import Step, run_steps
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources import feed_files
from chargeyard.sources.raw import RawTables
from chargeyard.streaming import topic

log = logging.getLogger(__name__)


def process_backlog(
    messages: DataFrame,
    landing_dir: str,
    raw: RawTables,
    warehouse: Warehouse,
    batch_limit: int,
) -> IncrementalLoad:
    """Ingest pending messages (``batch_limit`` per batch) and feed files, then load incrementally.

    Each of the three steps processes its input exactly once, so the job is safe to rerun.
    """

    def ingest_messages() -> None:
        topic.start_ingest(
            topic.stream_backlog(messages, raw, batch_limit), raw
        ).awaitTermination()

    def load_files() -> None:
        feed_files.load_new_files(landing_dir, raw)
        log.info("%d feed files refused so far", feed_files.rejected_files(raw).count())

    run_steps(raw.spark, {"messages": Step(ingest_messages), "files": Step(load_files)})
    return run_incremental_load(raw, warehouse)
