"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, md5, octet_length


def surrogate_key(*columns: str) -> Column:
    """Return an MD5 hash of the column values.

    Values are length-prefixed, so nulls, empty strings and strings containing the separator all
    produce different keys.
    """
    values = [col(name).cast("string") for name in columns]
    parts = [concat_ws(":", octet_length(value), value) for value in values]
    return md5(concat_ws("|", *parts))
