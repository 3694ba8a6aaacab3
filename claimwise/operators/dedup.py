"""Keep-first deduplication in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.session import stored

# Positions that are left out are listed by ranges of 2^RANGE_BITS, at two bytes each.
RANGE_BITS = 10


def first_positions(df: DataFrame, keys: Sequence[Column | str], order_by: str) -> DataFrame:
    """The smallest `order_by` value of each key. Null keys form one group."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return (
        df.groupBy(*[c.alias(f"_key{i}") for i, c in enumerate(cols)])
        .agg(F.min(order_by).alias(order_by))
        .select(order_by)
    )


def keep_first(df: DataFrame, keys: Sequence[Column | str], order_by: str) -> DataFrame:
    """Keep, for each key, the row with the smallest `order_by` value.

    `order_by` must be unique and not null. Null keys form one group. The first
    position of each key is found by a hash aggregate that combines on the map side
    and shuffles only (key, position); the rows are then kept by a semi join on the
    unique position. No task ever holds all rows of one key, so a key that fills a
    third of the table costs no more than any other.
    """
    return df.join(first_positions(df, keys, order_by), order_by, "left_semi")


def keep_positions(df: DataFrame, kept: DataFrame, order_by: str) -> DataFrame:
    """The rows of `df` whose `order_by` value, a whole number, is in `kept`.

    For jobs that keep nearly all rows of a large table. A semi join moves all of them; here only
    positions are moved. The few that are left out are stored first, so Spark knows how small that
    table is and broadcasts it. If they are many, it is an ordinary join.
    """
    part, offset = F.shiftright(order_by, RANGE_BITS), F.col(order_by).bitwiseAND((1 << RANGE_BITS) - 1).cast("short")
    left_out = df.select(order_by).join(kept, order_by, "left_anti").groupBy(part.alias("_range")).agg(
        F.collect_list(offset).alias("_left_out"))
    found = df.join(stored(left_out, "left-out"), part == F.col("_range"), "left")
    is_out = F.coalesce(F.array_contains("_left_out", offset), F.lit(False))
    return found.where(F.col(order_by).isNotNull() & ~is_out).select(df.columns)
