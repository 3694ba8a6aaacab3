"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each that it is there.

Rows are the leaves of one tree for each group (a language, say), in ascending order of their
ids; every run of `FANOUT` nodes is hashed into the node above it until one is left, the group's
root. The groups' roots are the leaves of a last tree, whose top stands for the whole dataset.

Proofs are made for a block of neighbouring leaves at a time. A block works out which nodes its
proofs need that its own leaves cannot give, fetches exactly these once, hashes the inner nodes
that its proofs share, and cuts each row's proof from them. So no proof walks the tree alone, and
a task holds one block and a few nodes for each level.

Null ids come first, rows that share an id are ordered by their digests, and rows that repeat in
full have leaves of their own. A null group is a group, the first one. An empty table gives an
empty manifest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from claimwise.llm.files import stored

FANOUT = 8
BLOCK_BITS = 12  # a block has up to 4,096 leaves
GROUPS = -1  # the number of the tree over the groups' roots; those of the groups count from 0

PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values: each is its length in bytes, a colon and its text, or - if null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def counts_by_level(leaves: int) -> list[int]:
    """How many nodes a tree has on each level, from its leaves to its root."""
    counts = [leaves]
    while counts[-1] > 1:
        counts.append(-(-counts[-1] // FANOUT))
    return counts


def missing_nodes(first: int, last: int, leaves: int) -> list[tuple[int, int]]:
    """The fewest nodes, as (level, position), that together with the leaves from first to last
    give every node next to their paths to the root."""
    missing = []
    for level, count in enumerate(counts_by_level(leaves)[:-1]):
        start, end = first - first % FANOUT, min(last - last % FANOUT + FANOUT, count)
        missing += [(level, i) for i in (*range(start, first), *range(last + 1, end))]
        first, last = first // FANOUT, last // FANOUT
    return missing


def hash_above(digests: dict[tuple[int, int], str], first: int, last: int, leaves: int) -> None:
    """Add the nodes above the leaves from first to last to digests, which holds these leaves and
    their missing nodes."""
    for level, count in enumerate(counts_by_level(leaves)[:-1]):
        first, last = first // FANOUT, last // FANOUT
        for i in range(first, last + 1):
            run = range(i * FANOUT, min((i + 1) * FANOUT, count))
            digests[level + 1, i] = _hash([digests[level, k] for k in run])


def _number_leaves(rows: DataFrame) -> DataFrame:
    """The rows stored in order, with their group's number (tree), their position in it (leaf),
    its size (leaves), the number of groups (trees), and the block that they share with their neighbours."""
    order = ["group", "id", "digest"]
    parts = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "manifest-rows")
    # One row for each group of a sorted part, however many leaves it has: few enough for one task to number.
    runs = parts.groupBy(F.shiftright("at", 33).alias("part"), "group").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    runs = (runs.withColumn("leaves", F.sum("n").over(whole))
            .withColumn("before", F.sum("n").over(whole.orderBy("part")) - F.col("n"))
            .withColumn("tree", (F.dense_rank().over(Window.orderBy("group")) - 1).cast("long"))
            .withColumn("trees", F.max("tree").over(Window.partitionBy()) + 1))
    found = parts.alias("l").join(runs.alias("r"), (F.shiftright("l.at", 33) == F.col("r.part"))
                                  & F.col("l.group").eqNullSafe(F.col("r.group")))
    return stored(found.select("l.row", "l.digest", "r.tree", (F.col("at") - F.col("start") + F.col("before")).alias("leaf"),
                               "r.leaves", "r.trees", F.shiftright("at", BLOCK_BITS).alias("block")), "manifest-leaves")


def _grow(nodes: DataFrame, name: str) -> DataFrame:
    """All nodes of some trees, from their leaves (tree, position, node, leaves): level by level,
    each is hashed from the run of nodes below it and stored."""
    levels = [nodes.withColumn("level", F.lit(0))]
    below, left = levels[0], nodes.agg(F.max("leaves")).first()[0] or 0
    while left > 1:
        left = -(-left // FANOUT)
        run = F.array_sort(F.collect_list(F.struct("position", "node")))
        below = stored(
            below.where("leaves > 1").groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position"), "level", "leaves")
            .agg(F.sha2(F.array_join(run["node"], ""), 256).alias("node"))
            .withColumn("level", F.col("level") + 1)
            .withColumn("leaves", F.ceil(F.col("leaves") / FANOUT)), f"{name}-{len(levels)}")
        levels.append(below)
    return _union(levels)


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def _needed(spans: DataFrame) -> DataFrame:
    """The nodes that each block must fetch, from what it holds of each tree: (block, tree, first, last, leaves)."""
    def find(batches):
        for batch in batches:
            found = [(block, tree, level, i) for block, tree, first, last, leaves in zip(*(c.to_pylist() for c in batch.columns))
                     for level, i in missing_nodes(first, last, leaves)]
            yield pa.RecordBatch.from_pydict({name: pa.array([f[k] for f in found], pa.int64())
                                              for k, name in enumerate(("block", "tree", "level", "position"))})

    return spans.mapInArrow(find, "block long, tree long, level long, position long")


def _prove_block(key: tuple, leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The roots and proofs of a block's leaves."""
    digests: defaultdict[int, dict[tuple[int, int], str]] = defaultdict(dict)
    for tree, level, i, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "position", "node"))):
        digests[tree][level, i] = digest
    spans: dict[int, tuple[int, int, int]] = {}
    places = list(zip(leaves["tree"].to_pylist(), leaves["leaf"].to_pylist()))
    for (tree, leaf), n, digest in zip(places, leaves["leaves"].to_pylist(), leaves["digest"].to_pylist()):
        digests[tree][0, leaf] = digest
        first, last, _ = spans.get(tree, (leaf, leaf, n))
        spans[tree] = min(first, leaf), max(last, leaf), n
    for tree, span in spans.items():
        hash_above(digests[tree], *span)
        digests[GROUPS][0, tree] = digests[tree][len(counts_by_level(span[2])) - 1, 0]
    spans[GROUPS] = min(spans), max(spans), leaves["trees"][0].as_py()
    hash_above(digests[GROUPS], *spans[GROUPS])
    counts = {tree: counts_by_level(n) for tree, (_, _, n) in spans.items()}

    @cache
    def proof(tree: int, level: int, i: int) -> list[dict[str, str]]:
        """What stands before and after each node in its run, from this node to the dataset's root."""
        if level == len(counts[tree]) - 1:
            return [] if tree == GROUPS else proof(GROUPS, 0, tree)
        start, known = i - i % FANOUT, digests[tree]
        end = min(start + FANOUT, counts[tree][level])
        return [{"before": "".join(known[level, k] for k in range(start, i)),
                 "after": "".join(known[level, k] for k in range(i + 1, end))}, *proof(tree, level + 1, i // FANOUT)]

    root = digests[GROUPS][len(counts[GROUPS]) - 1, 0]
    return pa.table({
        "row": leaves["row"], "digest": leaves["digest"],
        "group_root": pa.array([digests[GROUPS][0, tree] for tree, _ in places], pa.string()),
        "root": pa.array([root] * len(places), pa.string()),
        "proof": pa.array([proof(tree, 0, leaf) for tree, leaf in places],
                          pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})


def prove_rows(rows: DataFrame, digest: Column, id_col: str, group_col: str) -> DataFrame:
    """The manifest of some rows, whose digests are given: each row with its `digest`, `group_root`,
    the dataset's `root`, and its `proof`, which lists what stands before and after the nodes on its
    path in their runs, from the leaf up. Other columns pass through; those with these names are replaced.
    """
    leaves = _number_leaves(rows.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(group_col).alias("group"),
                                        digest.alias("digest")))
    nodes = _grow(leaves.select("tree", F.col("leaf").alias("position"), F.col("digest").alias("node"), "leaves"), "manifest-nodes")
    groups = nodes.where("leaves = 1").select(F.col("tree").alias("position"), "node")
    upper = _grow(groups.select(F.lit(GROUPS).cast("long").alias("tree"), "position", "node",
                                F.lit(groups.count()).cast("long").alias("leaves")), "manifest-groups")

    held = leaves.groupBy("block", "tree").agg(F.min("leaf").alias("first"), F.max("leaf").alias("last"),
                                               F.first("leaves").alias("leaves"), F.first("trees").alias("trees"))
    tops = held.groupBy("block").agg(F.lit(GROUPS).cast("long").alias("tree"), F.min("tree").alias("first"),
                                     F.max("tree").alias("last"), F.first("trees").alias("leaves"))
    fetched = (_needed(held.select("block", "tree", "first", "last", "leaves").unionByName(tops))
               .join(nodes.unionByName(upper).select("tree", "level", "position", "node"), ["tree", "level", "position"]))
    made = ("digest", "group_root", "root", "proof")
    schema = StructType([leaves.schema["row"], *(StructField(c, StringType()) for c in made[:3]), StructField("proof", PROOF)])
    proved = leaves.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(_prove_block, schema)
    return proved.select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in made), *made)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a row's digest gives with a proof; the row is in the dataset if it is the dataset's."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
