"""Collects the most frequent values of a counted table within a size bound."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counted: DataFrame, value: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Values (longs, read as unsigned) in ascending order, and their counts in column n.

    Spark counts how many values there are at each level of frequency, eight levels for every
    doubling. The highest levels that hold at most `most` values together are what is collected,
    so that no task sends more than its share and nothing is sorted on the way.
    """
    level = F.floor(8 * F.log2("n")).cast("int")
    least, total = None, 0
    for q, n in sorted(counted.groupBy(level.alias("q")).agg(F.count("*")).collect(), reverse=True):
        total += n
        if total > most:
            break
        least = q
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    found = counted.where(level >= least).select(value, "n").toArrow()
    values, n = found[value].to_numpy().astype(np.int64).view(np.uint64), found["n"].to_numpy()
    order = np.argsort(values)
    return values[order], n[order]
