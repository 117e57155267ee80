"""Nightly pipeline: check, build, test, train, predict and refresh. Stops at the first failure."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from time import sleep
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargeyard.forecast.model import BoostingParams, ModelStore
from chargeyard.forecast.scoring import append_predictions
from chargeyard.forecast.training import train_and_save
from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.models.staging import EVENTS, LOAD_TIME, with_load_time
from chargeyard.plans.build import build_warehouse
from chargeyard.plans.nightly import run_incremental_load
from chargeyard.plans.warehouse import Warehouse
from chargeyard.quality.data_tests import failed_tests, run_data_tests
from chargeyard.quality.freshness import FRESH_WITHIN, freshness
from chargeyard.sources.files import Journal
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.raw import RawTables
from chargeyard.sources.table import AppendTable, Table

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

TRAINING_COLUMNS = ("trees", "rmse", "baseline_rmse")
_STATUS_SCHEMA = """
    task_no int, task string, status string, measure bigint, trees int, rmse double,
    baseline_rmse double"""


class TaskResult(NamedTuple):
    status: str
    measure: int | None = None
    # Metrics reported by a successful training task.
    trees: int | None = None
    rmse: float | None = None
    baseline_rmse: float | None = None
    error: str | None = None


def _make_task_result(passed: bool, measure: int | None = None) -> TaskResult:
    return TaskResult(SUCCESS if passed else FAILED, measure)


def model_store(warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse.folder / "ml/models")


def prediction_table(warehouse: Warehouse) -> AppendTable:
    """Return the predictions table, named and stored as a raw input so accuracy reports find it."""
    raw_tables = RawTables(warehouse.spark, warehouse.folder.path)
    return AppendTable(raw_tables.location("fact_predictions_raw"))


def report_table(warehouse: Warehouse) -> Table:
    return warehouse.custom_table(
        "quality/data_tests", ["model", "column_name", "test"]
    )


@dataclass(frozen=True)
class DailyRun:
    """A single nightly run, identified by its ``as_of`` time."""

    raw: RawTables
    warehouse: Warehouse
    as_of: datetime
    # Quarantine invalid rows during the build instead of letting the data tests fail the run.
    screened: bool = False
    # Merge only the new raw rows instead of running a full refresh.
    incremental: bool = False
    retry_wait: timedelta = timedelta(minutes=5)
    boosting: BoostingParams = BoostingParams()
    # Exclusive load time cutoff for incremental runs. Remaining raw rows wait for a later run.
    until: datetime | None = None

    def run(self) -> bool:
        """Run the tasks that have not yet succeeded for this run; return whether all succeeded."""
        journal = self._journal()
        for name, task in self._tasks().items():
            if journal.latest.get(name, {}).get("status") == SUCCESS:
                continue
            if not self._attempt(name, task, journal):
                sleep(self.retry_wait.total_seconds())
                if not self._attempt(name, task, journal):
                    return False
        return True

    def status(self) -> DataFrame:
        """Return one row per task with its latest recorded result."""
        recorded = self._journal().latest
        results = [
            TaskResult(**recorded.get(name, {"status": SKIPPED}))
            for name in self._tasks()
        ]
        rows = [
            (task_no, name, *result[:-1])
            for task_no, (name, result) in enumerate(
                zip(self._tasks(), results), start=1
            )
        ]
        return create_local_df(self.raw.spark, rows, _STATUS_SCHEMA)

    @property
    def _run_id(self) -> str:
        return self.as_of.strftime("%Y%m%dT%H%M%S")

    def _journal(self) -> Journal:
        return Journal(self.warehouse.folder / "_runs" / self._run_id)

    def _tasks(self) -> dict[str, Callable[[], TaskResult]]:
        return {
            "check_raw_freshness": self._check_freshness,
            "build_models": self._build,
            "test_models": self._test,
            "train_model": self._train,
            "write_predictions": self._predict,
            "refresh_reports": self._mark_ready,
        }

    def _attempt(
        self, name: str, task: Callable[[], TaskResult], journal: Journal
    ) -> bool:
        try:
            result = task()
        except Exception as error:
            log.exception("task %s raised an error", name)
            result = TaskResult(FAILED, error=str(error))
        log.info("task %s: %s (%s)", name, result.status, result.measure)
        journal.add(journal.latest | {name: result._asdict()})
        return result.status == SUCCESS

    def _check_freshness(self) -> TaskResult:
        recent_events = self.raw.skipping_before(
            EVENTS.raw_table, self.as_of - FRESH_WITHIN
        )
        if self.until:
            is_before_cutoff = col(LOAD_TIME) < timestamp_ntz_literal(self.until)
            recent_events = (
                with_load_time(recent_events).filter(is_before_cutoff).drop(LOAD_TIME)
            )
        freshness_row = freshness({EVENTS.raw_table: recent_events}, self.as_of).first()
        return _make_task_result(freshness_row.is_fresh, freshness_row.recent_rows)

    def _build(self) -> TaskResult:
        if self.incremental:
            run_incremental_load(
                self.raw, self.warehouse, until=self.until, screened=self.screened
            )
        else:
            build_warehouse(self.raw, self.warehouse, screened=self.screened)
        return TaskResult(
            SUCCESS, self.warehouse.row_counts().groupBy().sum("row_count").first()[0]
        )

    def _test(self) -> TaskResult:
        report = report_table(self.warehouse)
        report.replace(run_data_tests(self.warehouse.tables()))
        failure_count = failed_tests(report.read())
        return _make_task_result(failure_count == 0, failure_count)

    def _train(self) -> TaskResult:
        dataset = self.warehouse.table("ml_training_dataset").read()
        model, _ = train_and_save(dataset, model_store(self.warehouse), self.boosting)
        if not model.is_trained:
            return TaskResult(FAILED, 0)
        train_rows, rmse, baseline = map(
            model.metrics.get, ("train_rows", "rmse", "baseline_rmse")
        )
        return TaskResult(SUCCESS, train_rows, model.trees.getNumTrees, rmse, baseline)

    def _predict(self) -> TaskResult:
        predictions = append_predictions(
            model_store(self.warehouse).load(),
            self.warehouse.table("ml_training_dataset").read(),
            prediction_table(self.warehouse),
            predicted_at=self.as_of,
            run_id=self._run_id,
        )
        return TaskResult(SUCCESS, predictions.count())

    def _mark_ready(self) -> TaskResult:
        marker = {
            "as_of": self.as_of.isoformat(),
            "load_no": self.warehouse.last_load()["load_no"],
        }
        Journal(self.warehouse.folder / "marts/_ready").add(marker)
        return TaskResult(SUCCESS)
