"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chargeyard.operators.spread import estimate_input_bytes, get_session_for_size
from chargeyard.sources.files import Location, TemporaryFolder

# Rows consist largely of digests and ids, which Snappy compresses poorly.
COMPRESSION = "zstd"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    with _lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="chargeyard-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, which is deleted on exit."""
    shared_folder = get_checkpoint_folder(spark)
    key = spark.sparkContext.applicationId, shared_folder
    with _lock:
        if key not in _application_folders:
            folder = TemporaryFolder(Location(spark, shared_folder))
            folder.remove_on_exit()
            _application_folders[key] = folder.path
        return _application_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    return f"{application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so that streams do not accumulate files."""
    folder = TemporaryFolder(Location(spark, application_folder(spark)))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _write(rows: DataFrame) -> str:
    folder = (
        f"{_scope.get() or application_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    )
    rows.write.parquet(folder, compression=COMPRESSION)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse by writing it to Parquet and reading it back.

    Parquet lets each consumer prune columns and gives the planner accurate size statistics.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(_write(rows))


def materialize_sized(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Like ``materialize``, but read the rows back in a session from ``get_session_for_size``."""
    folder = _write(rows)
    size_bytes = estimate_input_bytes(spark.read.schema(rows.schema).parquet(folder))
    return (
        get_session_for_size(spark, size_bytes).read.schema(rows.schema).parquet(folder)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage between loop iterations."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
