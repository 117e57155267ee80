"""Parquet sinks with atomic commits.

Parquet has no ``MERGE``, and overwriting a folder that is being read loses data if the job fails
midway. These sinks therefore only write new folders and commit them in one atomic step. Concurrent
writers are not supported.
"""

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    inline,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chargeyard.functions.clock import (
    add_minutes,
    interval_index,
    timestamp_ntz_literal,
)
from chargeyard.operators.spread import estimate_input_bytes
from chargeyard.sources.files import Journal, Location, OwnedFiles
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.scratch import COMPRESSION, materialize

LOAD_NO = "load_no"

# Sentinel period for rows with a null timestamp and for all rows of an unpartitioned table.
TIMELESS = -(2**31)

# A period with more file groups than this is compacted into one.
MAX_PARTS = 24

# Below this input size a shuffle is cheap, so rows are always repartitioned by period on write.
GATHERED_BELOW_BYTES = 32 * 2**20

SHARD = "_shard"
ROWS_PER_FILE = 75_000

# Approximate limit on the source data per merge task, in Parquet bytes.
MERGED_BYTES_PER_TASK = 32 * 2**20

MergeCondition = Callable[[Column, Column], Column]
RowFilter = Callable[[DataFrame], DataFrame]

_ROWS = "rows"
_RETIRED = "retired"
_ASIDE = "aside"


def differs(new: Column, stored: Column) -> Column:
    return ~new.eqNullSafe(stored)


class _FileGroup(NamedTuple):
    """The files of one kind that a single write added to a period partition."""

    write: str
    kind: str
    period: int

    def __str__(self) -> str:
        return f"write={self.write}/kind={self.kind}/period={self.period}"


class Table:
    """A keyed merge-on-read table, partitioned by time period.

    A merge writes only the new row versions and, separately, tombstones for the versions it retires.
    Reads filter out the retired versions. A journal tracks the current file groups. Each row records
    the number of the load that wrote it.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str],
        time_column: str | None = None,
        period_hours: int = 24,
        sorted_by: str | None = None,
    ):
        self.location = location
        self.key = list(key)
        self.time_column = time_column
        self.period_hours = period_hours
        self.sorted_by = sorted_by
        self._journal = Journal(location / "_journal")

    @property
    def exists(self) -> bool:
        return bool(self._journal.latest)

    @property
    def load_no(self) -> int:
        """The number of the last committed load, or 0 if there is none."""
        return self._journal.latest.get("load_no", 0)

    @property
    def periods(self) -> set[int]:
        return {group.period for group in self._parts("current")}

    @property
    def changed_periods(self) -> set[int]:
        """The periods that contain the rows returned by ``changes``."""
        return {group.period for group in self._parts("changes")}

    def period(self) -> Column:
        """Return an expression for a row's period index, counted from the Unix epoch."""
        if not self.time_column:
            return lit(TIMELESS)
        period_index = interval_index(self.time_column, self.period_hours * 60)
        return coalesce(period_index, lit(TIMELESS))

    def periods_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct periods in ``rows``. The date range bounds the result size."""
        return {period for (period,) in rows.select(self.period()).distinct().collect()}

    def read(
        self, periods: Collection[int] | None = None, with_load_no: bool = False
    ) -> DataFrame:
        """Read the current snapshot of all or selected periods, isolated from the next writes."""
        return self._current(periods).drop(
            "write", "period", *([] if with_load_no else [LOAD_NO])
        )

    def read_with_period_start(self) -> DataFrame:
        """Read all rows with a ``period_start`` column that supports partition pruning."""
        minutes = nullif(col("period"), lit(TIMELESS)) * (self.period_hours * 60)
        start = add_minutes(timestamp_ntz_literal(datetime(1970, 1, 1)), minutes)
        rows = self._current(None).withColumn("period_start", start)
        return rows.drop("write", "period", LOAD_NO)

    def changes(self, with_retired: bool = True) -> DataFrame:
        """Return the rows written by the last merge or replace and, optionally, those it retired.

        Downstream tables use this change feed to determine what to recompute.
        """
        groups = [
            group
            for group in self._parts("changes")
            if with_retired or group.kind == _ROWS
        ]
        return self._scan(groups, self._schema()).select(self._schema().names)

    def gather(
        self, rows: DataFrame, key: Column, sample: DataFrame, share: float
    ) -> DataFrame | None:
        """Repartition by a ``_shard`` column that splits each period by a hash of the key.

        One shuffle then serves both a window over shard and key, and the write. Shards are sized
        from ``sample``, whose sampling fraction is ``share``. Return None if the sample is empty or
        a skewed key would exceed the shard size.
        """
        key_counts = sample.groupBy(
            self.period().alias("period"), key.alias("key")
        ).count()
        stats = key_counts.groupBy("period").agg(
            F.sum("count").alias("n"), F.max("count").alias("top")
        )
        total_rows, max_period_rows, max_key_rows = stats.agg(
            F.sum("n"), F.max("n"), F.max("top")
        ).first()
        shard_capacity = ROWS_PER_FILE * share
        if not total_rows or max_key_rows > shard_capacity:
            return None
        shard = pmod(xxhash64(key), math.ceil(max_period_rows / shard_capacity))
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        # Assign several shards per task, since hashing distributes them unevenly.
        num_tasks = max(parallelism, math.ceil(total_rows / (4 * shard_capacity)))
        return rows.withColumn(SHARD, xxhash64(self.period(), shard)).repartition(
            num_tasks, SHARD
        )

    def replace(
        self,
        rows: DataFrame,
        load_no: int | None = None,
        side_column: str | None = None,
        gathered: bool = False,
        settle: Callable[[DataFrame], DataFrame | None] | None = None,
    ) -> DataFrame | None:
        """Overwrite the table with ``rows``.

        ``side_column`` names an extra struct column. Rows where it is not null are excluded from
        the table and their structs are returned as a side output, so one pass produces both.
        ``gathered`` means ``gather`` has already partitioned the rows, so the write skips its
        shuffle. ``settle`` receives the side output and may return extra rows for the same commit.
        """
        load_no = self.load_no + 1 if load_no is None else load_no
        kind = (
            when(col(side_column).isNotNull(), _ASIDE).otherwise(_ROWS)
            if side_column
            else lit(_ROWS)
        )
        written = self._write(
            rows.withColumns({LOAD_NO: lit(load_no), "kind": kind}), gathered
        )
        groups = [group for group in written if group.kind == _ROWS]
        side_output = None
        if side_column:
            side_output = self._scan(
                set(written) - set(groups), rows.select(side_column).schema
            )
            rows = rows.drop(side_column)
            side_output = side_output.select(f"{side_column}.*")
        if settle and (extra_rows := settle(side_output)) is not None:
            metadata_columns = {LOAD_NO: lit(load_no), "kind": lit(_ROWS)}
            groups += self._write(extra_rows.withColumns(metadata_columns))
        self._publish(rows.schema, load_no, groups, changes=groups)
        return side_output

    def merge(
        self,
        rows: DataFrame,
        load_no: int | None = None,
        periods: Collection[int] | None = None,
        replace_when: MergeCondition = differs,
        delete_when: str | None = None,
        within: RowFilter | None = None,
    ) -> None:
        """Upsert rows using null-safe key matching. Duplicate source keys raise an error.

        Only the periods of the source rows are read. Passing them, or a superset, as ``periods``
        saves a scan. ``replace_when`` receives the new and the stored row as structs.
        ``delete_when`` names an extra boolean column that flags keys for deletion. ``within``
        selects the stored rows that ``rows`` replaces; any of them missing from ``rows`` are
        deleted.
        """
        if self.exists and self._journal.latest["period_hours"] != self.period_hours:
            raise ValueError(
                f"{self.location} has no periods of {self.period_hours} hours"
            )
        load_no = self.load_no + 1 if load_no is None else load_no
        schema = rows.drop(delete_when).schema if delete_when else rows.schema
        num_tasks = 1
        if within is None and periods != set():
            rows = materialize(rows)
            within = self._with_keys_of(rows)
            num_tasks = math.ceil(estimate_input_bytes(rows) / MERGED_BYTES_PER_TASK)
        if periods is None:
            periods = self.periods_of(rows) if self.time_column else {TIMELESS}
        written = []
        if periods:
            stored = within(
                self._current(periods) if self.exists else self._scan([], schema)
            )
            changes = self._edits(
                rows, stored, schema.names, replace_when, delete_when, num_tasks
            )
            written = self._write(changes.withColumn(LOAD_NO, lit(load_no)))
        if any(group.period not in periods for group in written):
            raise ValueError(
                f"rows for {self.location} lie outside the periods named for them"
            )
        self._publish(
            schema, load_no, self._parts("current") + written, changes=written
        )
        self.compact(MAX_PARTS)

    def compact(self, max_file_groups: int = 1) -> None:
        """Rewrite periods with more than ``max_file_groups`` file groups, dropping retired rows."""
        counts = Counter(group.period for group in self._parts("current"))
        if to_compact := {
            period for period, count in counts.items() if count > max_file_groups
        }:
            rows = self.read(to_compact, with_load_no=True).withColumn(
                "kind", lit(_ROWS)
            )
            groups = [
                group
                for group in self._parts("current")
                if group.period not in to_compact
            ]
            groups += self._write(rows)
            self._publish(self._schema(), self.load_no, groups, self._parts("changes"))

    def superseded_paths(self) -> list[str]:
        """List obsolete paths that a retention job can delete once they have no active readers."""
        in_use = {*self._parts("current"), *self._parts("changes")}
        write_ids = [
            name.partition("=")[2] for name in self.location.names() if "=" in name
        ]
        groups = [
            group for write_id in sorted(write_ids) for group in self._listed(write_id)
        ]
        obsolete_paths = [
            f"{self.location}/{group}" for group in groups if group not in in_use
        ]
        return self._journal.superseded() + obsolete_paths

    def _parts(self, field: str) -> list[_FileGroup]:
        return (
            [_FileGroup(*group) for group in self._journal.latest[field]]
            if self.exists
            else []
        )

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        return StructType.fromJson(self._journal.latest["schema"])

    def _scan(self, groups: Iterable[_FileGroup], schema: StructType) -> DataFrame:
        schema = StructType(schema.toNullable().fields)
        schema.add(LOAD_NO, "integer").add("write", "string").add("period", "long")
        if not (paths := [f"{self.location}/{group}" for group in groups]):
            return create_local_df(self.location.spark, [], schema)
        reader = self.location.spark.read.schema(schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*paths).select(schema.names)

    def _current(self, periods: Collection[int] | None) -> DataFrame:
        groups = [
            g for g in self._parts("current") if periods is None or g.period in periods
        ]
        rows = self._scan(
            [group for group in groups if group.kind == _ROWS], self._schema()
        )
        if not (retired := [group for group in groups if group.kind == _RETIRED]):
            return rows
        tombstones = self._scan(retired, self._schema().add("from_write", "string"))
        tombstones = tombstones.select(
            struct(*self.key, col("from_write").alias("write")).alias("gone")
        )
        return rows.join(
            tombstones, struct(*self.key, "write") == col("gone"), "left_anti"
        )

    def _with_keys_of(self, rows: DataFrame) -> RowFilter:
        keys = rows.select(struct(*self.key).alias("given"))
        return lambda stored: stored.join(
            keys, struct(*self.key) == col("given"), "left_semi"
        )

    def _edits(
        self,
        rows: DataFrame,
        stored: DataFrame,
        columns: Sequence[str],
        replace_when: MergeCondition,
        delete_when: str | None,
        min_partitions: int,
    ) -> DataFrame:
        """Return the rows to add and the stored rows to retire, with their original write ids."""
        key = struct(*self.key).alias("key")
        row = struct(*columns)
        is_delete = col(delete_when) if delete_when else lit(False)
        error_message = concat(
            lit("merge batch holds a key twice: "), col("key").cast("string")
        )
        keyed = rows.select(key, when(~is_delete, row).alias("new"))
        if min_partitions > int(
            self.location.spark.conf.get("spark.sql.shuffle.partitions")
        ):
            keyed = keyed.repartition(min_partitions, "key")
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        is_unique = assert_true(col("copy") == 1, error_message).isNull()
        incoming = keyed.withColumn("copy", row_number).filter(is_unique)
        new, old = col("new"), col("old")
        is_upsert = new.isNotNull() & (old.isNull() | replace_when(new, old))
        changes = {
            _ROWS: when(is_upsert, new),
            _RETIRED: when(is_upsert | new.isNull(), old),
        }
        structs = (
            struct(lit(kind).alias("kind"), changes[kind].alias("row"))
            for kind in changes
        )
        return (
            stored.select(key, row.alias("old"), col("write").alias("from_write"))
            .join(incoming, "key", "full")
            .select(inline(array(*structs)), "from_write")
            .filter(col("row").isNotNull())
            .select("row.*", "kind", "from_write")
        )

    def _write(self, rows: DataFrame, gathered: bool = False) -> list[_FileGroup]:
        write_id = str(uuid.uuid4())
        rows = rows.withColumn("period", self.period())
        if self.time_column and not (gathered or self._lies_by_period(rows)):
            # Coalesce small periods into one file each and split large ones across tasks.
            rows = rows.hint("rebalance", "period")
        if self.sorted_by:
            rows = rows.sortWithinPartitions("kind", "period", self.sorted_by)
        writer = rows.write.partitionBy("kind", "period")
        writer.parquet(f"{self.location}/write={write_id}", compression=COMPRESSION)
        OwnedFiles.add(self.location / f"write={write_id}")
        return self._listed(write_id)

    def _lies_by_period(self, rows: DataFrame) -> bool:
        """Return whether the input is large and read from period partitions without a shuffle."""
        if estimate_input_bytes(rows) < GATHERED_BELOW_BYTES:
            return False
        plan = rows._jdf.queryExecution().executedPlan().toString()
        if re.search(r"\bExchange ", plan):
            return False
        files = rows.inputFiles()
        return bool(files) and all("/period=" in path for path in files)

    def _listed(self, write_id: str) -> list[_FileGroup]:
        return [
            _FileGroup(write_id, kind, int(name.removeprefix("period=")))
            for kind in (_ROWS, _RETIRED, _ASIDE)
            for name in sorted(
                (self.location / f"write={write_id}/kind={kind}").names()
            )
        ]

    def _publish(
        self,
        schema: StructType,
        load_no: int,
        current: list[_FileGroup],
        changes: list[_FileGroup],
    ) -> None:
        previous_writes = {
            group.write for group in self._parts("current") + self._parts("changes")
        }
        expired = self._journal.add(
            {
                "load_no": load_no,
                "period_hours": self.period_hours,
                "current": current,
                "changes": changes,
                "released": sorted(
                    previous_writes - {group.write for group in current + changes}
                ),
                "schema": schema.toNullable().jsonValue(),
            }
        )
        for write_id in expired.get("released", ()):
            OwnedFiles.remove(self.location / f"write={write_id}")


class AppendTable:
    """An append-only Parquet table that writes each named batch exactly once."""

    def __init__(self, location: Location, partition_by: Sequence[str] = ()):
        self.location = location
        self.partition_by = list(partition_by)

    @property
    def exists(self) -> bool:
        return self.last_batch() is not None

    def last_batch(self) -> str | None:
        """Return the last batch id in sort order, or None if there are no batches."""
        name = self.location.last_match("batch=*")
        return name and name.removeprefix("batch=")

    def has(self, batch_id: int | str) -> bool:
        return self._folder(batch_id).exists()

    def append(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append the rows idempotently, skipping a batch that is already committed."""
        if self.has(batch_id):
            return
        # Readers skip names that start with an underscore.
        staging = self.location / f"_{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partition_by).parquet(
            staging.path, compression=COMPRESSION
        )
        staging.publish_as(self._folder(batch_id))

    def read(self, batch_id: int | str | None = None) -> DataFrame:
        """Read the given batch, or all batches by default."""
        folder = self.location if batch_id is None else self._folder(batch_id)
        return self.location.spark.read.parquet(folder.path).drop("batch")

    def _folder(self, batch_id: int | str) -> Location:
        return self.location / f"batch={batch_id}"
