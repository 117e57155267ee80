"""Incremental ingestion of weather and price files, which land as ``FEED/YYYY/MM/DD/NAME.json``.

Spark's file sources skip empty files and names starting with "_" or ".", and fail on names
containing ":". The executors therefore list and read the date folders directly, and a persisted
ledger tracks which files have already been ingested.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    regexp_extract,
    struct,
    substring_index,
    timestamp_micros,
    to_date,
    to_json,
    translate,
    try_validate_utf8,
    when,
    year,
)

from chargeyard.functions.clock import format_iso_timestamp, to_utc_ntz
from chargeyard.functions.json_text import JsonField, with_members
from chargeyard.models.enrichment import FEEDS
from chargeyard.sources.files import Location
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.raw import CONTENT, LOAD_DATE, METADATA, RawTables
from chargeyard.sources.scratch import materialize, scratch_scope
from chargeyard.sources.table import AppendTable


def _landing_date() -> Column:
    """Parse the landing date from ``file_path``, or return null if it has no valid date."""
    date_path = regexp_extract("file_path", r"^\w+/(\d\d\d\d/\d\d/\d\d)(/|\z)", 1)
    return translate(date_path, "/", "-").try_cast("date")


def _file_ledger_table(target: RawTables) -> AppendTable:
    """Return the ledger of ingested files, with their raw bytes and any rejection ``reason``."""
    return AppendTable(target.folder / "ledgers/feed_files")


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths for parallel I/O, as Spark's size-based partitioning would use one task."""
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _list_entries(folders: DataFrame, landing_uri: str) -> DataFrame:
    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(landing_uri)
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
            )
            if entries:
                yield pa.record_batch(
                    {
                        "file_path": [
                            f"{folder}/{entry.base_name}" for entry in entries
                        ],
                        "is_file": [entry.is_file for entry in entries],
                        "micros": [(entry.mtime_ns or 0) // 1000 for entry in entries],
                    }
                )

    return folders.mapInArrow(
        list_partition, "file_path string, is_file boolean, micros long"
    )


def _list_dated_folders(feeds: DataFrame, landing_uri: str) -> DataFrame:
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(landing_uri)
        folders = [path for batch in batches for path in batch["file_path"].to_pylist()]
        for _ in ("year", "month", "day"):
            folders = [
                f"{folder}/{entry.base_name}"
                for folder in folders
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{folder}", True)
                )
                if entry.type == fs.FileType.Directory
            ]
        yield pa.record_batch({"file_path": pa.array(folders, pa.string())})

    return feeds.mapInArrow(walk, "file_path string").filter(year(_landing_date()) > 0)


def _with_content(files: DataFrame, landing_uri: str) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(landing_uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return stream.read()

        for batch in batches:
            contents = pa.array(
                map(read_bytes, batch["file_path"].to_pylist()), pa.binary()
            )
            yield batch.append_column("content", contents)

    raw_files = files.mapInArrow(
        read_partition, "file_path string, micros long, content binary"
    )
    decoded = raw_files.withColumn(
        CONTENT, try_validate_utf8(col("content").cast("string"))
    )
    reason = when(length("content") == 0, "empty").when(
        ~col("is_valid"), "no_json_object"
    )
    return with_members(decoded, CONTENT, [], valid="is_valid").select(
        "file_path",
        substring_index("file_path", "/", 1).alias("feed"),
        to_utc_ntz(timestamp_micros("micros")).alias("modified_at"),
        "content",
        reason.alias("reason"),
    )


def _extract_readings(files: DataFrame, feed: str) -> DataFrame:
    accepted = files.filter(col("reason").isNull() & (col("feed") == feed))
    return accepted.withColumn(CONTENT, col("content").cast("string"))


def _append_readings(target: RawTables, batch_id: str) -> None:
    metadata = to_json(
        struct(format_iso_timestamp("modified_at").alias("CreateTime"), "file_path")
    )
    for feed in FEEDS:
        readings = _extract_readings(
            _file_ledger_table(target).read(batch_id), feed.name
        ).select(
            CONTENT, metadata.alias(METADATA), to_date("modified_at").alias(LOAD_DATE)
        )
        target.sink(feed.kind.raw_table).append(readings, batch_id)


def load_new_files(landing_dir: str, target: RawTables) -> None:
    """Append each new file containing a single JSON object to its feed's raw table, exactly once.

    The ledger acts as a write-ahead log: files are recorded there before being copied to the raw
    tables, so the next run can complete an interrupted load.
    """
    spark = target.spark
    ledger = _file_ledger_table(target)
    if last_batch := ledger.last_batch():
        _append_readings(target, last_batch)
    landing_uri = quote(Location(spark, landing_dir).qualified(), safe=":/")
    feeds = create_local_df(spark, [(feed.name,) for feed in FEEDS], "file_path string")
    files = _list_entries(
        _repartition_paths(_list_dated_folders(feeds, landing_uri)), landing_uri
    )
    is_json_file = col("is_file") & col("file_path").rlike(r"[^/]\.json\z")
    files = files.filter(is_json_file).drop("is_file")
    with scratch_scope(spark):
        new_files = materialize(
            files.join(ledger.read(), "file_path", "left_anti") if last_batch else files
        )
        if last_batch and new_files.isEmpty():
            return
        batch_id = f"files-{int(last_batch.removeprefix('files-')) + 1 if last_batch else 1:010d}"
        ledger.append(
            _with_content(_repartition_paths(new_files), landing_uri).hint("rebalance"),
            batch_id,
        )
    _append_readings(target, batch_id)


def loaded_files(target: RawTables) -> DataFrame:
    """Return all successfully loaded files, with each reading's source id and timestamp."""
    feed_dfs = []
    for feed in FEEDS:
        fields = (
            JsonField(feed.source_column, "string", "source_id"),
            JsonField("timestamp", "timestamp_ntz", "reading_timestamp"),
        )
        feed_dfs.append(
            with_members(
                _extract_readings(_file_ledger_table(target).read(), feed.name),
                CONTENT,
                fields,
            )
        )
    return reduce(DataFrame.union, feed_dfs).select(
        "file_path",
        "feed",
        _landing_date().alias("landing_date"),
        "source_id",
        "reading_timestamp",
        CONTENT,
    )


def rejected_files(target: RawTables) -> DataFrame:
    """Return rejected feed files with their raw bytes and rejection reason."""
    rejected = _file_ledger_table(target).read().dropna(subset="reason")
    return rejected.select("file_path", "feed", "content", "reason")
