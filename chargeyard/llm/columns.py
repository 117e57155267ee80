"""Column expressions for processing the words, lines or matches within a text."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer cannot inline into downstream expressions.

    An array inlined into a lambda is recomputed for every element. A generator blocks projection
    and filter pushdown and, unlike ``let``, preserves code generation for the expressions.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running aggregate (e.g. sum or max) in log n passes of doubling stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(items: Column) -> Column:
        max_exponent = ceil(log2(greatest(size(items), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), items, scan_step)

    return let(values, scan)
