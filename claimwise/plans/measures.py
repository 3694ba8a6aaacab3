"""Claim measures pre-aggregated on the fact before any dimension is joined.

Reports join a dimension only to label or regroup keys, so the fact is first reduced
to one row per join key (partial aggregation on the map side, then a small shuffle),
and the dimension is joined to that reduced table. Dimension rows that repeat a key
multiply the reduced counts exactly as they would multiply fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions import MONEY, MONEY_TOTAL, mean_cents, rate_pct

MEASURES = ("n", "denied", "billed", "denied_billed")


def denied_amount(amount: str = "billed_amount", flag: str = "is_denied") -> Column:
    """The amount on a denied row, 0.00 on any other."""
    return F.when(F.col(flag) == 1, F.col(amount)).otherwise(F.lit(0).cast(MONEY))


def fact_measures(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, denials, billed and denied dollars per combination of `keys`."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_denied").alias("denied"),
        F.sum("billed_amount").alias("billed"),
        F.sum(denied_amount()).alias("denied_billed"),
    )


def regroup(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up pre-aggregated measures over coarser `keys`."""
    return measures.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("denied").alias("denied"),
        F.sum("billed").cast(MONEY_TOTAL).alias("billed"),
        F.sum("denied_billed").cast(MONEY_TOTAL).alias("denied_billed"),
    )


def rate(denied: str = "denied", n: str = "n") -> Column:
    """Denial rate in percent, one decimal, half away from zero."""
    return rate_pct(denied, n, 1)


def mean(total: str = "billed", n: str = "n") -> Column:
    """Exact mean billed amount in cents."""
    return mean_cents(total, n)
