"""Tracking of which raw rows a warehouse has processed.

Raw data arrives in deliveries: files, or batch folders written by the loaders. The warehouse
records each delivery it has read, so a load reads only the unprocessed ones, regardless of their
rows' load times. A load with a load time cutoff reads a delivery only up to that cutoff, and
records it as the delivery's watermark.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.models.staging import LOAD_TIME, RecordSpec, may_be_loaded_since
from chargeyard.sources.raw import RawTables

# A watermark is an ISO timestamp or one of these sentinels, which sort before and after any time.
NOT_AT_ALL, WHOLLY = "", "wholly"

# Maps each delivery name to its [version stamp, watermark].
ProcessedDeliveries = dict[str, list[str]]


@dataclass(frozen=True)
class Advance:
    """The processed deliveries of one raw table before and after a load."""

    before: ProcessedDeliveries
    after: ProcessedDeliveries

    @classmethod
    def plan(
        cls,
        deliveries: dict[str, str],
        before: ProcessedDeliveries,
        until: datetime | None,
    ) -> "Advance":
        """Plan a load of all pending data up to ``until``. Rewritten deliveries are reprocessed."""
        watermark = until.isoformat() if until else WHOLLY
        before = {
            name: state
            for name, state in before.items()
            if deliveries.get(name) == state[0]
        }
        target = {name: [version, watermark] for name, version in deliveries.items()}
        return cls(
            before,
            {name: max(new, before.get(name, new)) for name, new in target.items()},
        )

    @property
    def is_empty(self) -> bool:
        return self.before == self.after

    @property
    def adds_to_earlier_deliveries(self) -> bool:
        return 0 < len(self.before) < len(self.after)

    def parsed(
        self, raw: RawTables, spec: RecordSpec, fraction: float = 1.0
    ) -> DataFrame:
        """Read and parse the load's rows, optionally sampling a random ``fraction`` of them.

        Rows without a parseable load time are included in a delivery's final increment.
        """
        names_by_range = defaultdict(list)
        for name, (_, end) in self.after.items():
            _, start = self.before.get(name, (None, NOT_AT_ALL))
            if start < end:
                names_by_range[start, end].append(name)
        dfs = []
        for (start, end), names in (
            names_by_range or {(NOT_AT_ALL, WHOLLY): []}
        ).items():
            df = raw.delivered(spec.raw_table, names)
            load_time = col(LOAD_TIME)
            df = df.sample(fraction, seed=0) if fraction < 1 else df
            if start == NOT_AT_ALL:
                df = spec.parse(df)
            else:
                since = datetime.fromisoformat(start)
                df = spec.parse(df.filter(may_be_loaded_since(since)))
                df = df.filter(
                    load_time.isNull() | (load_time >= timestamp_ntz_literal(since))
                )
            if end != WHOLLY:
                df = df.filter(
                    load_time < timestamp_ntz_literal(datetime.fromisoformat(end))
                )
            dfs.append(df)
        return reduce(DataFrame.union, dfs)
