"""Ingest raw records and the station registry, with optional data quality validation."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from chargeyard.models.dimensions import dim_station
from chargeyard.models.staging import (
    TEXT_HASH,
    UNREADABLE,
    UNSETTLED,
    RecordSpec,
    quarantine_payload,
    count_malformed_records,
    text_hash,
    replace_raw_text_with_hash,
)
from chargeyard.operators.spread import estimate_input_bytes
from chargeyard.plans.deliveries import Advance
from chargeyard.plans.warehouse import Warehouse
from chargeyard.quality.screening import with_quarantine_reason
from chargeyard.sources.raw import CONTENT, RawTables
from chargeyard.sources.table import SHARD, Table, differs

# Minimum input size at which sampling a raw table costs less than the shuffle it avoids.
SAMPLED_FROM_BYTES = 32 * 2**20
SAMPLE_SHARE = 0.002

# Broadcast up to this many hashes of tied records to look up their raw text without a shuffle.
MOST_BROADCAST_TIES = 2_000_000

_QUARANTINE_CONDITION = "reason IS NOT NULL"


def _filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(f"NOT {_QUARANTINE_CONDITION}").drop("reason")


def _resolve_ties(
    kind: RecordSpec, parsed: DataFrame, unsettled: DataFrame
) -> DataFrame | None:
    """Deduplicate tied keys using raw text as the tiebreaker. Only tied records are reparsed."""
    tied_df = unsettled.dropna(subset=TEXT_HASH)
    if not (tie_count := tied_df.count()):
        return None
    hashes = tied_df.select(TEXT_HASH)
    hashes = broadcast(hashes) if tie_count <= MOST_BROADCAST_TIES else hashes
    deduped_df = kind.winners(
        parsed.join(hashes, text_hash() == col(TEXT_HASH), "left_semi")
    )
    return deduped_df.join(tied_df.select(kind.id_column), kind.id_column, "left_semi")


@dataclass(frozen=True)
class LoadIngestor:
    """The ingestion steps of a numbered load. Each is safe to rerun after an interruption."""

    warehouse: Warehouse
    load_no: int
    # Whether to quarantine rows that would fail a data test.
    screened: bool = False
    # Whether staging retains the raw text, which breaks ties between versions.
    keep_text: bool = False

    def versions(self, name: str) -> Table:
        """Return the deduplicated table, including any rows that fail validation."""
        return (
            self.warehouse.unscreened(name)
            if self.screened
            else self.warehouse.table(name)
        )

    def stations(self, registry: DataFrame) -> DataFrame:
        """Return the station dimension as it will be stored."""
        rows = dim_station(registry)
        return (
            _filter_valid_rows(with_quarantine_reason("dim_station", rows))
            if self.screened
            else rows
        )

    def replace_stations(self, registry: DataFrame) -> None:
        if self.screened:
            self.screen_all("dim_station", dim_station(registry))
        else:
            self.warehouse.table("dim_station").replace(
                dim_station(registry), self.load_no
            )

    def replace_versions(
        self, kind: RecordSpec, raw: RawTables, advance: Advance
    ) -> None:
        """Stage all raw rows and quarantine the malformed ones, parsing them in one pass.

        Large tables are shuffled without their raw text, which is looked up only to break ties.
        """
        table = self.versions(kind.staged_table)
        parsed = advance.parsed(raw, kind)
        sharded_df = None
        if not self.keep_text and estimate_input_bytes(parsed) >= SAMPLED_FROM_BYTES:
            # Malformed rows have no key, so their raw text distinguishes them.
            key_hash = xxhash64(*kind.key, quarantine_payload())
            sample_df = advance.parsed(raw, kind, SAMPLE_SHARE)
            sharded_df = table.gather(
                replace_raw_text_with_hash(parsed), key_hash, sample_df, SAMPLE_SHARE
            )
        if sharded_df is None:
            combined_df = kind.winners_and_unreadable(parsed, self.keep_text)
            malformed_df = table.replace(combined_df, self.load_no, UNREADABLE)
        else:
            combined_df = kind.clear_winners(sharded_df, [SHARD])
            resolve_ties = partial(_resolve_ties, kind, parsed)
            unresolved_df = table.replace(
                combined_df, self.load_no, UNSETTLED, gathered=True, settle=resolve_ties
            )
            malformed_df = unresolved_df.filter(col(TEXT_HASH).isNull())
        self.warehouse.quarantine(kind).replace(
            count_malformed_records(malformed_df), self.load_no
        )

    def merge_versions(self, kind: RecordSpec, parsed: DataFrame) -> None:
        """Upsert a batch, updating a row only if the new version differs and ranks at least as high.

        Large batches are sampled to choose the task count, so ``parsed`` should be materialized.
        """
        table = self.versions(kind.staged_table)
        sharded_df = None
        if table.exists and table.load_no >= self.load_no:
            return
        if estimate_input_bytes(parsed) >= SAMPLED_FROM_BYTES:
            valid_df = parsed.filter("is_valid")
            sample_df = valid_df.sample(SAMPLE_SHARE, seed=0)
            sharded_df = table.gather(
                valid_df, xxhash64(*kind.key), sample_df, SAMPLE_SHARE
            )
        if sharded_df is None:
            deduped_df = kind.winners(parsed, self.keep_text)
        else:
            deduped_df = kind.winners(sharded_df, self.keep_text, [SHARD])
        precedence = [*kind.precedence, *([CONTENT] if self.keep_text else [])]

        def should_update(new: Column, stored: Column) -> Column:
            new_rank, stored_rank = (
                struct(*[row[name] for name in precedence]) for row in (new, stored)
            )
            return (new_rank >= stored_rank) & differs(new, stored)

        if table.exists:
            table.merge(deduped_df, self.load_no, replace_when=should_update)
        else:
            table.replace(deduped_df, self.load_no, gathered=sharded_df is not None)

    def add_unreadable(self, kind: RecordSpec, parsed: DataFrame) -> None:
        """Merge malformed rows into the quarantine table, adding to existing ``copies`` counts."""
        table = self.warehouse.quarantine(kind)
        new_counts = count_malformed_records(parsed.filter("NOT is_valid"))
        if table.load_no < self.load_no and (periods := table.periods_of(new_counts)):
            grouped = new_counts.unionByName(table.read(periods)).groupBy(
                new_counts.drop("copies").columns
            )
            total_counts = grouped.agg(F.sum("copies").alias("copies"))
            table.merge(
                total_counts, self.load_no, periods, within=lambda stored: stored
            )

    def screen_all(self, name: str, rows: DataFrame) -> None:
        checked_df = with_quarantine_reason(
            name, rows, self.warehouse.get("dim_station")
        )
        self.warehouse.screened_out(name).replace(
            checked_df.filter(_QUARANTINE_CONDITION), self.load_no
        )
        self.warehouse.table(name).replace(_filter_valid_rows(checked_df), self.load_no)

    def screen_again(self, name: str, rows: DataFrame, periods: set[int]) -> None:
        """Revalidate the given rows, moving them into or out of quarantine."""
        checked_df = with_quarantine_reason(
            name, rows, self.warehouse.get("dim_station")
        )
        for table, delete_condition, columns in (
            (
                self.warehouse.screened_out(name),
                f"NOT {_QUARANTINE_CONDITION}",
                checked_df.columns,
            ),
            (self.warehouse.table(name), _QUARANTINE_CONDITION, rows.columns),
        ):
            changes_df = checked_df.select(
                *columns, expr(delete_condition).alias("leaves")
            )
            table.merge(changes_df, self.load_no, periods, delete_when="leaves")
