"""Block and allow lists for URLs, at the size of public lists (millions of rules).

A rule names a host and the start of a path and holds for that host and its subdomains; of
the rules that fit a URL the longest wins. A URL has few possible rules: one for each end of
its host and each length of path that rules have. A blocked Bloom filter over the listed
rules passes the few that may exist to an exact join, which removes the filter's false hits.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.columns import let, lower_ascii

#: The filter is an array of 64-bit blocks; a rule sets BITS bits of one block.
BITS = 5
BITS_PER_RULE = 16
MAX_BLOCKS = 1 << 19  # 4 MB, whatever the number of rules
RULES = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z in lower case.

    Empty for null and for URLs without ://.
    """
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to the first ? or #; empty as in `url_host`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """BITS bits of a block, from a second hash of the key."""
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        bit = F.pmod(F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 6 * i), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def build_filter(rules: DataFrame, key: str = "key") -> tuple[list[int], int]:
    """The Bloom filter's blocks. Blocks are OR-ed together by Spark; at most MAX_BLOCKS of
    them come back, so the filter keeps its size bound and only passes more false hits."""
    blocks = min(MAX_BLOCKS, max(1, rules.count() * BITS_PER_RULE // 64 + 1))
    filled = rules.groupBy(_block(F.col(key), blocks).alias("b")).agg(F.bit_or(_mask(F.col(key))).alias("m"))
    out = [0] * blocks
    for b, m in filled.collect():
        out[b] = m
    return out, blocks


def _may_exist(key: Column, filled: Column, blocks: int) -> Column:
    return F.get(filled, _block(key, blocks)).bitwiseAND(_mask(key)) == _mask(key)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The pages with host, path, rule (host and path of the longest fitting rule, or null)
    and verdict (that rule's, or the default).

    Of fitting rules with equal length the one with the longer host wins; a rule listed with
    two verdicts blocks. Rules without host or verdict are ignored and a null path counts as
    empty. Null URLs and URLs without :// get empty parts and the default. Repeated rows stay,
    and columns named like the results are replaced. URLs are looked up once for each different
    host and path, so a site that holds a third of the pages costs no more than others.
    """
    spark = pages.sparkSession
    listed = (rules.where("host IS NOT NULL AND verdict IS NOT NULL")
              .select(lower_ascii(F.col("host")).alias("r_host"), F.coalesce("path", F.lit("")).alias("r_path"), "verdict")
              .groupBy("r_host", "r_path").agg(F.max("verdict").alias("r_verdict"))
              .withColumn("key", F.concat("r_host", "r_path")))
    filled, blocks = build_filter(listed)
    lengths = [r[0] for r in listed.select(F.length("r_path")).distinct().collect()]  # at most the longest path

    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    bits = spark.createDataFrame([(filled,)], "filled array<long>").select("filled").scalar()
    suffixes = let(F.split("host", r"\."), lambda labels: F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                      lambda p: p.isNotNull()) if lengths else F.array().cast("array<string>")
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.struct(
        s.alias("r_host"), p.alias("r_path")))))
    possible = (parts.select("host", "path").distinct()
                .select("host", "path", F.explode(keys).alias("k"))
                .where(_may_exist(F.concat("k.r_host", "k.r_path"), bits, blocks))
                .select("host", "path", "k.*"))
    best = (possible.join(listed, ["r_host", "r_path"])
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("key"), F.length("r_host"), F.col("key").alias("rule"),
                                F.col("r_verdict").alias("verdict"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return (parts.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))


#: Country and language sections to leave out of a crawl, and the exceptions.
SECTION_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict under the section rules: which pages a crawl may keep."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(SECTION_RULES, RULES)
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
