"""Surrogate keys numbered in order of first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the value ranges that are numbered independently; because the ordering
# values are unique integers, no range holds more than this many rows.
RANGE_WIDTH = 1 << 20


def number_by(df: DataFrame, order_col: str, key_name: str, start: int = 1) -> DataFrame:
    """Add `key_name` = start, start+1, ... without gaps in ascending `order_col`.

    `order_col` must hold unique, non-null whole numbers. Rows are numbered inside
    fixed ranges of the ordering value, each range in its own task, and a range's
    offset is the number of rows in the ranges before it. The offsets table has one
    row per non-empty range, so no task ever sees more than RANGE_WIDTH rows.
    """
    bucketed = df.withColumn("_range", F.floor(F.col(order_col) / RANGE_WIDTH))
    counts = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_range").orderBy(order_col)
    return (
        bucketed.withColumn("_pos", F.row_number().over(within))
        .join(offsets, "_range")
        .withColumn(key_name, (F.col("_offset") + F.col("_pos") + (start - 1)).cast("int"))
        .drop("_range", "_pos", "_offset")
    )


def first_seen_keys(
    df: DataFrame, value_col: str, order_col: str, key_name: str, start: int = 1
) -> DataFrame:
    """One row per distinct value, keyed by the order of its first appearance.

    The distinct step is a partial-plus-final aggregate, so a value that fills a
    third of the rows is reduced on the map side before any shuffle.
    """
    firsts = df.groupBy(value_col).agg(F.min(order_col).alias("_first"))
    return number_by(firsts, "_first", key_name, start).select(key_name, value_col)
