"""Command-line interface. A command exits with status 1 if its check or any of its tasks fails."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargeyard.plans.backlog import process_backlog
from chargeyard.plans.build import build_warehouse
from chargeyard.plans.catalog import STORED_MODELS
from chargeyard.plans.daily import DailyRun, model_store, report_table
from chargeyard.plans.nightly import run_incremental_load
from chargeyard.plans.warehouse import Warehouse
from chargeyard.quality.data_tests import failed_tests, run_data_tests
from chargeyard.queries import forecasts
from chargeyard.queries.lookup import duration, discover_queries, parse_parameters
from chargeyard.session import start_session
from chargeyard.sources import feed_files
from chargeyard.sources.raw import ACKNOWLEDGEMENTS, RawTables
from chargeyard.sources.registry import load_registry
from chargeyard.streaming import topic
from chargeyard.streaming.live_tables import LiveTables
from chargeyard.streaming.lookups import open_lookups

_MAX_DISPLAY_ROWS = 50

# Argument definitions shared by all commands.
_ARGUMENTS = {
    "raw_dir": {"help": "folder of the raw tables"},
    "warehouse_dir": {"help": "folder of the built tables"},
    "data_dir": {"help": "folder of the raw tables or of a built warehouse"},
    "csv_path": {"help": "the registry as CSV with a header line"},
    "backlog_dir": {"help": "folder that holds charger_messages.parquet"},
    "landing_dir": {"help": "folder in which the feeds' files land"},
    "name": {"help": "one of the names that 'list' prints", "metavar": "name"},
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result as Parquet to a new folder",
    },
    "--tables": {
        "nargs": "+",
        "choices": STORED_MODELS,
        "default": STORED_MODELS,
        "metavar": "T",
    },
    "--screened": {
        "action": "store_true",
        "help": "set aside rows that would fail a data test",
    },
    "--incremental": {
        "action": "store_true",
        "help": "merge new rows instead of rebuilding",
    },
    "--radius-km": {
        "type": float,
        "help": "distance up to which stations are neighbors",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first day of the date dimension",
    },
    "--days": {"type": int, "help": "length of the date dimension"},
    "--period-hours": {"type": int, "help": "length of a table partition"},
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave rows loaded from then on for later",
    },
    "--acknowledged": {
        "action": "store_true",
        "help": "also apply the operators' log of actions",
    },
    "--batch-limit": {
        "type": int,
        "default": topic.BATCH_LIMIT,
        "help": "messages in a batch",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the run's time in UTC",
    },
    "--retry-wait": {"type": duration, "default": DailyRun.retry_wait},
    "--allowance": {
        "type": duration,
        "help": "set aside rows that come later than this",
    },
    "--every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "--files-per-batch": {"type": int},
    "--backlog": {
        "metavar": "FOLDER",
        "help": "folder that holds charger_messages.parquet",
    },
    "--kafka": {"nargs": 2, "metavar": ("SERVERS", "TOPIC")},
}

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], bool | None], Sequence[str]]
] = {}
_SETTINGS_FLAGS = ("--radius-km", "--first-day", "--days", "--period-hours")


def _register_command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse with its stored settings, applying any command-line overrides."""

    def get_overrides(*names: str) -> dict:
        return {
            name: value for name in names if (value := vars(args).get(name)) is not None
        }

    stored = Warehouse(spark, args.warehouse_dir).settings
    calendar = replace(stored.calendar, **get_overrides("first_day", "days"))
    settings = replace(
        stored, calendar=calendar, **get_overrides("radius_km", "period_hours")
    )
    return Warehouse(spark, args.warehouse_dir, settings)


def _save_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


@_register_command("load-registry", "csv_path", "raw_dir")
def _load_registry(spark: SparkSession, args: Namespace) -> None:
    """Replace the station registry from a CSV file."""
    print(
        f"{load_registry(spark, args.csv_path, args.raw_dir).count()} stations loaded"
    )


@_register_command("load-feeds", "landing_dir", "raw_dir")
def _load_feeds(spark: SparkSession, args: Namespace) -> None:
    """Load new weather and price files, and list the rejected files."""
    raw = RawTables(spark, args.raw_dir)
    feed_files.load_new_files(args.landing_dir, raw)
    _save_or_show(feed_files.rejected_files(raw).select("file_path", "reason"))


@_register_command(
    "ingest", "raw_dir", "--backlog", "--kafka", "--every", "--batch-limit"
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest charger messages from Kafka or a stored backlog into the raw table."""
    if bool(args.backlog) == bool(args.kafka) or (args.backlog and args.every):
        raise SystemExit("give either --backlog, or --kafka with or without --every")
    target = RawTables(spark, args.raw_dir)
    if args.kafka:
        source = f"kafka-{args.kafka[1]}"
        messages = topic.read_kafka(spark, *args.kafka, args.batch_limit)
    else:
        source = "backlog"
        backlog = RawTables(spark, args.backlog).stream("charger_messages")
        messages = topic.stream_backlog(backlog, target, args.batch_limit, source)
    topic.start_ingest(messages, target, args.every, source).awaitTermination()


@_register_command(
    "carry", "backlog_dir", "landing_dir", "raw_dir", "warehouse_dir", "--batch-limit"
)
def _ingest_and_merge(spark: SparkSession, args: Namespace) -> None:
    """Ingest pending messages and feed files, and merge them into all tables."""
    messages = RawTables(spark, args.backlog_dir).stream("charger_messages")
    raw = RawTables(spark, args.raw_dir)
    warehouse = _open_warehouse(spark, args)
    load = process_backlog(messages, args.landing_dir, raw, warehouse, args.batch_limit)
    print(f"load {load.number} applied")
    _save_or_show(feed_files.rejected_files(raw).select("file_path", "reason"))


@_register_command(
    "build", "raw_dir", "warehouse_dir", "--tables", "--screened", *_SETTINGS_FLAGS
)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the warehouse from all raw rows."""
    warehouse = _open_warehouse(spark, args)
    build_warehouse(
        RawTables(spark, args.raw_dir), warehouse, args.tables, args.screened
    )
    _save_or_show(warehouse.row_counts(args.tables))


@_register_command(
    "catch-up",
    *(
        "raw_dir",
        "warehouse_dir",
        "--tables",
        "--until",
        "--screened",
        "--acknowledged",
    ),
    *_SETTINGS_FLAGS,
)
def _merge_pending(spark: SparkSession, args: Namespace) -> None:
    """Merge unprocessed raw rows and any registry changes into the warehouse."""
    raw = RawTables(spark, args.raw_dir)
    warehouse = _open_warehouse(spark, args)
    acknowledgements = raw[ACKNOWLEDGEMENTS] if args.acknowledged else None
    load = run_incremental_load(
        raw,
        warehouse,
        args.tables,
        args.until,
        args.screened,
        acknowledgements=acknowledgements,
    )
    print(f"load {load.number} applied")
    if (changes := warehouse.registry_changes()).has(load.number):
        _save_or_show(changes.read(load.number).select("station_id", "change"))


@_register_command(
    "stream",
    *(
        "raw_dir",
        "warehouse_dir",
        "--tables",
        "--allowance",
        "--every",
        "--files-per-batch",
    ),
    *_SETTINGS_FLAGS,
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream raw charger rows into the tables of a dedicated warehouse."""
    events = RawTables(spark, args.raw_dir).stream(
        "raw_charger_sessions", args.files_per_batch
    )
    warehouse = _open_warehouse(spark, args)
    lookups = partial(open_lookups, args.raw_dir, warehouse)
    live_tables = LiveTables(warehouse, args.tables, lookups, args.allowance)
    live_tables.start(events, args.every).awaitTermination()


@_register_command("test", "warehouse_dir")
def _test(spark: SparkSession, args: Namespace) -> bool:
    """Run the data tests and store their report."""
    warehouse = _open_warehouse(spark, args)
    report = report_table(warehouse)
    report.replace(run_data_tests(warehouse.tables()))
    _save_or_show(report.read().orderBy("passed", "model", "column_name"))
    return failed_tests(report.read()) == 0


@_register_command("train", "warehouse_dir")
def _train(spark: SparkSession, args: Namespace) -> bool:
    """Train a model on the stored feature table, save it and print its holdout metrics."""
    store = model_store(_open_warehouse(spark, args))
    holdout_df = forecasts.train_forecast_model(
        spark, args.warehouse_dir, store.folder.path
    )
    if holdout_df.isEmpty():
        return False
    model = store.load()
    print(f"model {model.version}: {model.metrics}")
    return True


@_register_command("predict", "warehouse_dir")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Append predictions for the latest slots to the warehouse's prediction table."""
    model_dir = model_store(_open_warehouse(spark, args)).folder.path
    predictions = forecasts.write_predictions(
        spark, args.warehouse_dir, args.warehouse_dir, model_dir
    )
    print(f"{predictions.count()} predictions logged")


@_register_command(
    "daily",
    *(
        "raw_dir",
        "warehouse_dir",
        "--as-of",
        "--screened",
        "--incremental",
        "--retry-wait",
    ),
    *_SETTINGS_FLAGS,
)
def _run_daily(spark: SparkSession, args: Namespace) -> bool:
    """Run or resume the daily pipeline: check, build, test, train, predict and refresh."""
    raw = RawTables(spark, args.raw_dir)
    warehouse = _open_warehouse(spark, args)
    daily_run = DailyRun(
        raw, warehouse, args.as_of, args.screened, args.incremental, args.retry_wait
    )
    succeeded = daily_run.run()
    _save_or_show(daily_run.status())
    return succeeded


@_register_command("query", "name", "data_dir", "--set", "--save")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query = discover_queries()[args.name]
    _save_or_show(
        query(spark, args.data_dir, **parse_parameters(query, args.set)), args.save
    )


@_register_command("sql", "warehouse_dir", "statement", "--save")
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the warehouse tables."""
    _open_warehouse(spark, args).register_views()
    _save_or_show(spark.sql(args.statement), args.save)


@_register_command("superseded", "warehouse_dir")
def _list_superseded_paths(spark: SparkSession, args: Namespace) -> None:
    """Print the paths that contain only superseded rows. Run this while no job is writing."""
    for path in _open_warehouse(spark, args).superseded_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chargeyard", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Print the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            choices = {"choices": discover_queries()} if argument == "name" else {}
            subparser.add_argument(argument, **_ARGUMENTS[argument], **choices)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chargeyard").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or start_session(settings=settings)
    return 1 if handler(spark, args) is False else 0
