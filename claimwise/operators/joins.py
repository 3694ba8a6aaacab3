"""Joins that keep the semantics of the extracts while staying shuffle-friendly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key` where null matches only null; `key` appears once.

    Spark plans a null-safe equality as an ordinary hash or sort-merge join on
    (coalesced key, is-null flag), so this is one equi-join. All null keys share one
    partition; adaptive execution splits that partition if it is skewed.
    """
    r = right.withColumnRenamed(key, "_right_key")
    joined = left.join(r, left[key].eqNullSafe(r["_right_key"]), "inner")
    return joined.drop("_right_key")


def null_safe_anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of `left` with no row of `right` whose `key` is equal, null matching null.

    The right side is reduced to its distinct keys (a partial aggregate) first.
    """
    keys = right.select(F.col(key).alias("_right_key")).distinct()
    return left.join(keys, left[key].eqNullSafe(keys["_right_key"]), "left_anti")
