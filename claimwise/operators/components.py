"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood.

    For each node u with m(u) = min(u, neighbours of u), emit (v, m(u)) for each
    neighbour v > u. The neighbourhood minimum is a map-side-combined aggregate; the
    emission is a many-to-one join on u, which adaptive execution splits when one
    node has a very large share of the edges.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(low, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them.

    Input edges point from the larger to the smaller node. For each node u with
    m(u) = min(u, smaller neighbours of u), emit (u, m(u)) and (v, m(u)) for each
    smaller neighbour v other than m(u).
    """
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(low, "a")
    return (
        linked.select("a", F.col("m").alias("b"))
        .unionByName(linked.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one outgoing edge and every edge ends at a root."""
    if not edges.groupBy("a").count().where(F.col("count") > 1).isEmpty():
        return False
    roots_hit = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
    return roots_hit.isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    `edges` holds one row per edge between the non-null nodes in `src` and `dst` (both
    of one comparable type; repeated edges and self loops are allowed). Returns one row
    per node that occurs in an edge: (node, component).

    The alternation of large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turns each component into a star around
    its smallest node in O(log^2 n) rounds, independent of the component's diameter.
    Every step is a shuffle aggregate plus a join; no task ever holds a node's whole
    neighbour list, so a hub node with a third of all edges only makes its join
    partition large, which adaptive skew handling splits. Each round's edges are
    written once as Parquet to a new folder under the shared checkpoint folder and
    read back, so the lineage stays one round long and a lost executor recomputes at
    most one round.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    rounds = iter(range(1 << 62))

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/round-{next(rounds)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    nodes = (
        pairs.select(F.col("a").alias("node"))
        .unionByName(pairs.select(F.col("b").alias("node")))
        .distinct()
    )
    current = (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    current = stored(current)
    while not _is_star_forest(current):
        current = stored(_small_star(_large_star(current)))
    return (
        nodes.join(current, nodes["node"] == current["a"], "left")
        .select("node", F.coalesce(current["b"], nodes["node"]).alias("component"))
    )
