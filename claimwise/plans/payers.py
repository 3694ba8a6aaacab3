"""Abbreviated payer names: which plan a shortened name stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _letters(word: Column) -> Column:
    return F.split(word, "")


def _initials(words: Column) -> Column:
    return F.array_join(F.transform(words, lambda w: F.left(w, F.lit(1))), "")


def _contractions(words: Column) -> Column:
    """The name with each run of two or more words written by its initials: Blue Shield Gold gives
    BSG, BS Gold and Blue SG."""
    n = F.size(words)

    def runs_from(start: Column) -> Column:
        lengths = F.when(n - start >= 2, F.sequence(F.lit(2), n - start)).otherwise(F.array().cast("array<int>"))
        return F.transform(lengths, lambda length: F.array_join(F.concat(
            F.slice(words, F.lit(1), start), F.array(_initials(F.slice(words, start + 1, length))),
            F.slice(words, start + length + 1, n)), " "))

    return F.flatten(F.transform(F.sequence(F.lit(0), n - 1), runs_from))


def _shortens(short: Column, word: Column) -> Column:
    """True if a word begins like another and has its letters in the same order: adv for advantage."""
    steps = F.array_join(F.transform(F.slice(_letters(short), F.lit(2), F.length(short)), lambda c: F.concat(F.lit("[^"), c, F.lit("]*"), c)), "")
    return F.regexp_like(word, F.concat(F.lit("^"), F.left(short, F.lit(1)), steps))


def expand_abbreviations(names: DataFrame, name_col: str) -> DataFrame:
    """(short, full): the names that abbreviate exactly one other name, with that name.

    A name is an abbreviation if each of its words shortens the word in the same place, or if one of
    its words is made of the initials of several. A name that could stand for two plans is left out.
    Only names with the same initials are compared, and contracted names are found by an equi-join.
    """
    words = F.filter(F.split(F.regexp_replace(F.lower(name_col), r"[^\p{L}\p{N} ]", ""), " +"), lambda w: w != "")
    rows = names.select(F.col(name_col).alias("name"), words.alias("words")).where(F.size("words") > 0).distinct()
    short = rows.select(F.col("name").alias("short"), F.col("words").alias("short_words"), _initials(F.col("words")).alias("key"))
    full = rows.select(F.col("name").alias("full"), "words", _initials(F.col("words")).alias("key"))
    pairs = F.arrays_zip("short_words", "words")
    shortened = short.join(full, "key").where(
        (F.size("short_words") == F.size("words")) & (F.length(F.array_join("short_words", "")) < F.length(F.array_join("words", "")))
        & F.forall(pairs, lambda p: _shortens(p["short_words"], p["words"]))).select("short", "full")
    contracted = full.select("full", F.explode(_contractions(F.col("words"))).alias("written")).join(
        short.select("short", F.array_join("short_words", " ").alias("written")), "written").select("short", "full")
    found = shortened.unionByName(contracted).distinct()
    whole = found.join(found.select(F.col("short").alias("full")).distinct(), "full", "left_anti")  # not themselves abbreviations
    return whole.groupBy("short").agg(F.min("full").alias("full"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
