"""Change detection between station registry snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from chargeyard.models.enrichment import STATION_ATTRIBUTES
from chargeyard.operators.proximity import POSITION

# Registry columns that propagate to event, slot and session rows.
_TRACKED_COLUMNS = (
    "station_id",
    *POSITION,
    "grid_region",
    "utility_zone",
    *STATION_ATTRIBUTES,
)


def diff_stations(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the added, removed and changed stations with their ``old`` and ``new`` rows."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        stored_df.select("station_id", struct("*").alias("old"))
        .join(
            incoming_df.select("station_id", struct("*").alias("new")),
            "station_id",
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select("station_id", change_type.alias("change"), "old", "new")
    )


def get_tracked_change_versions(changes_df: DataFrame) -> DataFrame:
    """Return the old and new station rows for changes affecting stored events, slots or sessions."""
    old, new = (
        struct(*(col(side)[name].alias(name) for name in _TRACKED_COLUMNS))
        for side in ("old", "new")
    )
    versions = inline(when(old != new, array(old, new)))
    return changes_df.select(versions).dropna(subset="station_id")
