"""Groups of near-duplicate documents, by an inverted join over MinHash coordinates.

Two texts are linked when their sets of word shingles overlap by a similarity or more. Each set
gets a signature of COORDINATES numbers, and two sets agree in about as many of them as they
are similar. Documents are posted under the (coordinate, value) pairs of their signatures, and
documents that meet there are compared by how many coordinates agree in full.

A pair that agrees in MATCHES coordinates must meet in any COORDINATES - MATCHES + 1 of them,
so every document is posted under only so many, and it skips its most frequent values: the
order of values by frequency is the same for all documents, which keeps the guarantee.

Hot groups stay cheap. Equal sets are one node, named by a hash of one of their rows. Values that
only one node has are dropped before anything is joined. Under each value, documents are first
compared with one of them only: in the first round the most central one, which has the most
coordinates in common with others (a text that was copied and edited many times shares more with
the copies than they do with each other), then a different one in each round. What a round links
is one group from then on, and only documents of different groups are compared further. When a
round links nothing new or ROUNDS are over, the documents of different groups that still meet are
compared in pairs, but for those that short sketches of their sets prove too different.
Links are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.counts import most_frequent
from claimwise.llm.files import ROW, keyed_rows, stored
from claimwise.llm.hashing import WORDS, mix, runs
from claimwise.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80
COORDINATES = 96
MATCHES = 58  # a pair with similarity 0.8 agrees in 77 on average; fewer than 58 has a chance of 7e-6
POSTED = COORDINATES - MATCHES + 1
FREQUENT_SAMPLE = 8  # one set in so many is counted to find frequent values; only the order depends on it
MAX_FREQUENT = 1 << 20
ROUNDS = 3
SKETCH_BITS = 1024
CACHED_SETS = 500
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The distinct runs of `size` words as sorted hashes; a text with fewer words is one run.
    Words are separated by ASCII white space, with A-Z in lower case."""
    words = (text or b"").lower().split()
    return np.unique(runs(WORDS.of(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of each of COORDINATES hash functions over a set."""
    lowest = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(items), 1 << 13):
        hashed = (np.multiply.outer(_FACTORS, items[i:i + (1 << 13)]) >> np.uint64(32)).astype(np.uint32)
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest


def sketch(items: np.ndarray) -> np.ndarray:
    """For each of SKETCH_BITS parts of the hash range, whether the set has an odd number of items there."""
    odd = np.bincount((items % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row, id and name: n (size of its set), key (equal for equal sets, null for empty ones), blank
    (the text if its set is empty), signature, sketch."""
    def scan(batches):
        for batch in batches:
            n, keys, blank, signatures, sketches = [], [], [], [], []
            for text in batch.column(3).to_pylist():
                s = shingles(text, size)
                n.append(len(s))
                keys.append(np.array([s.sum(), np.bitwise_xor.reduce(mix(s))], np.uint64).tobytes() if len(s) else None)
                blank.append(None if len(s) else text)
                signatures.append(signature(s).tobytes() if len(s) else None)
                sketches.append(sketch(s))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(blank, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                ["row", "id", "name", "n", "key", "blank", "signature", "sketch"])

    return docs.select("row", "id", "name", "text").mapInArrow(
        scan, "row long, id long, name long, n long, key binary, blank binary, signature binary, sketch array<long>")


def _values(signatures: list[bytes]) -> np.ndarray:
    """The (coordinate, value) pairs of signatures as one number each."""
    flat = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, COORDINATES)
    return flat.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))


def _frequent_values(nodes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent values in ascending order, and each one's rank by frequency from 1."""
    def scan(batches):
        for batch in batches:
            if batch.num_rows:
                value, count = np.unique(_values(batch.column(0).to_pylist()), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(count)], ["value", "n"])

    counted = stored(nodes.where(F.pmod(F.xxhash64("id"), F.lit(FREQUENT_SAMPLE)) == 0).select("signature")
                     .mapInArrow(scan, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).where("n > 1"),
                     "frequent-values")
    value, n = most_frequent(counted, "value", MAX_FREQUENT)
    ranks = np.empty(len(value), np.uint64)
    ranks[np.lexsort((value, n))] = np.arange(1, len(value) + 1, dtype=np.uint64)
    return value, ranks


def _postings(nodes: DataFrame) -> DataFrame:
    """value, id, n, central: each node under the POSTED least frequent values of its signature, if
    another node is there too. central is how many of all its values are frequent."""
    shared = nodes.sparkSession.sparkContext.broadcast(_frequent_values(nodes))

    def scan(batches):
        frequent, ranks = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _values(batch.column(2).to_pylist())
            order, central = mix(values) >> np.uint64(24), np.zeros(len(values), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
                found = frequent[at] == values
                order |= np.where(found, ranks[at], np.uint64(0)) << np.uint64(40)
                central = found.sum(axis=1)
            chosen = np.take_along_axis(values, np.argpartition(order, POSTED - 1, axis=1)[:, :POSTED], axis=1)
            repeat = np.repeat(np.arange(batch.num_rows), POSTED)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen.ravel().view(np.int64)), batch.column(0).take(pa.array(repeat)),
                 batch.column(1).take(pa.array(repeat)), pa.array(central[repeat])], ["value", "id", "n", "central"])

    posted = stored(nodes.select("id", "n", "signature").mapInArrow(scan, "value long, id long, n long, central long"), "postings")
    several = posted.groupBy("value").agg(F.count("*").alias("k")).where("k > 1").select("value")
    return stored(posted.join(several, "value", "left_semi"), "shared-postings")


def _sizes_fit(a: str, b: str, pct: int):
    return (100 * F.least(a, b) >= pct * F.greatest(a, b))


def _agreeing(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in MATCHES coordinates or more, with the number."""
    def scan(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, COORDINATES) for i in (2, 3))
            same = (a == b).sum(axis=1)
            keep = pa.array(same >= MATCHES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(keep), batch.column(1).filter(keep), pa.array(same).filter(keep)], ["a", "b", "same"])

    of = nodes.select("id", "signature")
    both = (pairs.join(of.toDF("a", "sa"), "a").join(of.toDF("b", "sb"), "b").select("a", "b", "sa", "sb"))
    return both.mapInArrow(scan, "a long, b long, same long")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, pct: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def scan(batches):
        known: dict[int, np.ndarray] = {}

        def set_of(node, text):
            if node not in known:
                if len(known) >= CACHED_SETS:
                    known.clear()
                known[node] = shingles(text, size)
            return known[node]

        for batch in batches:
            keep = []
            for a, b, ta, tb in zip(*(c.to_pylist() for c in batch.columns)):
                a_set, b_set = set_of(a, ta), set_of(b, tb)
                common = len(np.intersect1d(a_set, b_set, assume_unique=True))
                keep.append(100 * common >= pct * (len(a_set) + len(b_set) - common))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    # stored first, so Spark knows how few they are and need not move every text to find them
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "nodes-in-pairs")
    texts = stored(docs.join(needed, "id", "left_semi").groupBy("id").agg(F.first("text").alias("text")), "texts")
    both = pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b").select("a", "b", "ta", "tb")
    return stored(both.mapInArrow(scan, "a long, b long"), "links")


def _with_one(meeting: DataFrame, nodes: DataFrame, turn: int, pct: int) -> DataFrame:
    """For each node the pair (a, b) that agrees best, b being the one node that `turn` picks
    under each value: the most central at first, then others."""
    pick = -F.col("central") if turn == 0 else F.xxhash64("id", F.lit(turn))
    one = meeting.groupBy("value").agg(F.min(F.struct(pick.alias("pick"), "id", "n", "g")).alias("s"), F.count("*").alias("k")).where("k > 1")
    one = one.select("value", F.col("s.id").alias("b"), F.col("s.n").alias("m"), F.col("s.g").alias("h"))
    near = (meeting.join(one, "value").where((F.col("g") != F.col("h")) & _sizes_fit("n", "m", pct))
            .select(F.col("id").alias("a"), "b").distinct())
    return (_agreeing(near, nodes).groupBy("a").agg(F.max(F.struct("same", (-F.col("b")).alias("b"))).alias("best"))
            .select("a", (-F.col("best.b")).alias("b")))


def _still_open(posted: DataFrame, group: DataFrame) -> DataFrame:
    """The postings under values where more than one group meets, with each node's group."""
    grouped = posted.join(group.toDF("id", "g"), "id", "left").withColumn("g", F.coalesce("g", "id"))
    several = grouped.groupBy("value").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low != high")
    return stored(grouped.join(several.select("value"), "value", "left_semi"), "open-postings")


def _in_pairs(meeting: DataFrame, sketches: DataFrame, pct: int) -> DataFrame:
    """The pairs (a, b) of nodes of different groups that meet under a value and can be similar
    by their sketches: sets differ in at least as many shingles as their sketches do in bits.
    Each posting carries its node's smaller values, so that a pair comes out only once, under the
    smallest value that it shares."""
    nodes = stored(meeting.groupBy("id", "n", "g").agg(F.sort_array(F.collect_set("value")).alias("values"))
                   .join(sketches, "id"), "open-nodes")
    one = nodes.select("*", F.posexplode("values").alias("at", "value")).select(
        "value", "id", "n", "g", "sketch", F.slice("values", F.lit(1), F.col("at")).alias("smaller"))
    other = one.select("value", *(F.col(c).alias(c + "2") for c in ("id", "n", "g", "sketch", "smaller")))
    different = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch2")[i])) for i in range(SKETCH_BITS // 64))
    possible = (100 + pct) * different <= (100 - pct) * (F.col("n") + F.col("n2"))
    # a merge join: the exploded postings are far larger than the table that Spark judges them by
    return (one.join(other.hint("merge"), "value").where((F.col("g") < F.col("g2")) & _sizes_fit("n", "n2", pct) & possible
                                           & ~F.arrays_overlap("smaller", "smaller2"))
            .select(F.col("id").alias("a"), F.col("id2").alias("b")))


def _linked_by_id(groups: DataFrame, some: DataFrame, of_set: DataFrame) -> DataFrame:
    """The groups (g, first, component_id) with one component_id for those that share an id."""
    key = F.xxhash64("key")
    shared = stored(some.where("id IS NOT NULL").groupBy("id").agg(F.min(key).alias("low"), F.max(key).alias("high"))
                    .where("low != high").select("id"), "ids-of-several-texts")
    if shared.isEmpty():
        return groups
    meeting = stored(some.join(shared, "id").join(of_set, "key").select("id", "g").distinct(), "groups-by-id")
    edges = meeting.join(meeting.groupBy("id").agg(F.min("g").alias("h")), "id")
    joined = connected_components(edges, "g", "h").toDF("g", "h")
    lowest = joined.join(groups, "g").groupBy("h").agg(F.min("component_id").alias("lowest"))
    return (groups.join(joined.join(lowest, "h").select("g", "lowest"), "g", "left")
            .select("g", "first", F.coalesce("lowest", "component_id").alias("component_id")))


def _link(rows: DataFrame, size: int, pct: int) -> DataFrame:
    """row, id, n, component_id and kept for rows of row, id, name and text."""
    sets = stored(_sets(rows, size), "shingle-sets")
    some = sets.where("key IS NOT NULL")
    equal = some.groupBy("key").agg(F.min(F.struct("name", "n", "signature", "sketch")).alias("one"),
                                    F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"))
    equal = stored(equal.select("key", "first", F.col("one.name").alias("id"), "one.n", "one.signature", "one.sketch"), "distinct-sets")
    nodes = equal.select("id", "n", "signature", "sketch")
    texts = rows.select(F.col("name").alias("id"), "text")
    posted = _postings(nodes)

    meeting = posted.withColumn("g", F.col("id"))  # g: the group that a node is in so far
    links = None
    for turn in range(ROUNDS):
        new = _confirmed(stored(_with_one(meeting, nodes, turn, pct), "pairs"), texts, size, pct)
        if links is not None and new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        meeting = _still_open(posted if turn == 0 else meeting.drop("g"), connected_components(links, "a", "b"))
    rest = _agreeing(_in_pairs(meeting, nodes.select("id", "sketch"), pct), nodes).select("a", "b")
    rest = _confirmed(stored(rest, "pairs"), texts, size, pct)

    component = connected_components(links.unionByName(rest), "a", "b").toDF("id", "g")
    of_set = stored(equal.select("key", "id", "first").join(component, "id", "left")
                    .select("key", "first", F.coalesce("g", "id").alias("g")), "set-groups")
    groups = of_set.groupBy("g").agg(F.min("first").alias("first")).select(
        "g", F.col("first.row").alias("first"), F.col("first.id").alias("component_id"))
    of_set = of_set.select("key", "g")
    linked = some.select("row", "id", "n", "key").join(
        of_set.join(_linked_by_id(groups, some.select("id", "key"), of_set), "g"), "key")
    same = Window.partitionBy("id", "blank", F.when(F.col("id").isNull(), F.col("row"))).orderBy("row")
    alone = sets.where("key IS NULL").select("row", "id", "n", F.col("id").alias("component_id"),
                                             (F.row_number().over(same) == 1).alias("kept"))
    return linked.select("row", "id", "n", "component_id", (F.col("row") == F.col("first")).alias("kept")).unionByName(alone)


def _rows(docs: DataFrame, row: Column, id_col: str, text_col: str) -> DataFrame:
    """row, id, name and text. The name is a hash of id and text: texts can be found again by it in
    another read of the table, where rows may be numbered differently."""
    rows = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.withColumn("name", F.xxhash64("id", "text").bitwiseAND(F.lit((1 << 63) - 1)))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """Per document: its id, n_shingles, component_id (the smallest id it is linked with, over any
    number of links) and kept (it is the one row that stays of its near duplicates: the one with
    the smallest id, or any if none has an id).

    Texts without words (null, empty, only white space) have no shingles and are linked with
    nothing; of rows that repeat such a text under one id one is kept. Rows that repeat an id with
    different texts share a component_id with each other's duplicates, but each text is kept
    unless it has a near duplicate itself. Rows without an id are compared like all others; the
    component_id is null where no linked row has an id. Links are exact: similarity is
    100 * intersection >= similarity_pct * union on whole texts, though a pair may be missed with
    the small chance given for MATCHES. An empty table gives an empty result.
    """
    rows = _rows(docs, F.monotonically_increasing_id(), id_col, text_col)
    return _link(rows, shingle_words, similarity_pct).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that link_near_duplicates keeps, with their columns as they were."""
    keyed = keyed_rows(docs)
    copies = _link(_rows(keyed, F.col(ROW), id_col, text_col), SHINGLE_WORDS, SIMILARITY_PCT).where("NOT kept")
    return keyed.join(copies.select(F.col("row").alias(ROW)), ROW, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates by shingles of four words."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return link_near_duplicates(docs, shingle_words=4)
