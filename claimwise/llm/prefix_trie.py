"""A trie of conversations by their turns, which shows what they share: a burst trie.

Conversations lie in containers under heads, the trie's upper nodes, without the turns that lead
there. A container with too many conversations is burst: its conversations move into containers under new
heads, one for each next turn. The containers that are left are sorted, and one sweep over each
turns it into nodes.

Conversations with the same turns are put together first, so a group of copies costs little
wherever it lies. A turn is known by a 128-bit digest of its role and text; a conversation is one
row of such digests. An empty table gives no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.columns import split_words
from claimwise.llm.files import stored

HELD_CONVERSATIONS = 1 << 9  # a container with more different ones is burst
IDS_TOGETHER = 1 << 12  # copies are listed in pieces, each for so many neighbouring ids

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODE_SCHEMA = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE)
_NO_ENDS = sha256(b"").hexdigest()


def number_turns(conversations: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with their position in the conversation, from 1.

    Turns without a number come first; those with the same one are ordered by role and text. A null
    role or text is an empty one. Rows without a conversation's id are left out.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def _distinct_conversations(turns: DataFrame) -> DataFrame:
    """The different sequences of turns, and which conversations have them: in pieces, by ranges of ids."""
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    turn = F.when(F.col("position").isNotNull(),
                  F.struct("position", digest.alias("id"), F.size(split_words(F.col("text"))).alias("words")))
    rows = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rest = F.transform("turns", lambda t: F.struct(t["id"], t["words"]))
    pieces = (rows.groupBy(rest.alias("rest"), F.floor(F.col("conv_id") / IDS_TOGETHER).alias("span"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")))
    return pieces.select("rest", F.get("ids", F.lit(0)).alias("first"), F.size("ids").cast("long").alias("n"),
                         F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))


class _Node:
    """A node that may still get members."""

    __slots__ = ("conv_id", "n", "children", "leaves", "saved", "words", "ends", "below")

    def __init__(self, words: int):
        self.conv_id, self.words, self.ends = None, words, None
        self.n = self.children = self.leaves = self.saved = 0
        self.below: list[tuple] = []  # its finished children, which lack only their parent's name

    def admit(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n


def _sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes of containers whose rows come in order: (head, depth, words, parent, burst, rest, first, n, ids).
    Heads are marked by their digest."""
    stack: list[_Node] = []
    path: list[bytes] = []
    head = depth = parent = burst = None

    def finish() -> Iterator[tuple]:
        """Close the lowest open node."""
        node = stack.pop()
        node.saved += (node.n - 1) * node.words
        leaves = node.leaves or 1
        yield from ((c, d, node.conv_id, *more) for c, d, *more in node.below)
        found = (node.n, node.children, leaves, node.saved, node.ends.hexdigest() if node.ends else _NO_ENDS)
        if not stack:
            yield node.conv_id, depth, parent, *found, head, burst
            return
        path.pop()
        above = stack[-1]
        above.admit(node.conv_id, node.n)
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + node.saved
        above.below.append((node.conv_id, depth + len(stack), *found, None, None))

    for row_head, row_depth, words, row_parent, row_burst, rest, first, n, ids in rows:
        if row_head != head:
            while stack:
                yield from finish()
            head, depth, parent, burst = row_head, row_depth, row_parent, row_burst
            stack.append(_Node(words))
        shared = 0
        while shared < min(len(path), len(rest)) and path[shared] == rest[shared]["id"]:
            shared += 1
        while len(path) > shared:
            yield from finish()
        for turn in rest[shared:]:
            path.append(turn["id"])
            stack.append(_Node(turn["words"]))
        last = stack[-1]
        last.admit(first, n)
        if last.ends is None:
            last.ends = sha256(ids.encode())
        else:
            last.ends.update(f",{ids}".encode())
    while stack:
        yield from finish()


def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*NODE, "head", "burst"]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.bool_()]

    def batch(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes), types)], names)

    held = []
    for node in _sweep(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
        held.append(node)
        if len(held) == 10_000:
            yield batch(held)
            held = []
    if held:
        yield batch(held)


def _upper_nodes(heads: DataFrame, swept: DataFrame, containers: DataFrame) -> DataFrame:
    """The nodes of burst containers. What lies below them is added up along the containers' paths."""
    found = swept.where("head IS NOT NULL")
    paths = containers.where("NOT burst").groupBy("head").agg(F.first("path").alias("path"))
    below = found.join(paths, "head").select(F.explode("path").alias("head"), "n_leaves", "saved_tokens")
    own = heads.select(F.explode(F.concat("path", F.array("head"))).alias("head"), F.lit(0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = below.unionByName(own).groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = found.where("burst").select("head", "ends_sha256")
    return (heads.join(sums, "head").join(ends, "head", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))).select(*NODE))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per node: every different sequence of first turns, from the root without turns.

    turns has the columns conv_id, position, role and text; positions order a conversation's turns,
    and a row without one stands for a conversation that may have no turns. A node is named by the
    smallest of its conversations and by its depth. n_convs counts the conversations that begin with
    its turns, n_children the nodes just below it, n_leaves those in its subtree, itself included,
    that have none below. saved_tokens adds up over the subtree how many words of each node's last turn need no
    second copy. ends_sha256 is a digest of the conversations that end there, as a comma-joined list in
    ascending order.
    """
    rows = stored(_distinct_conversations(turns).select(
        F.lit(b"").alias("head"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("words"), F.lit(None).cast("long").alias("parent"),
        F.lit(False).alias("burst"), F.array().cast("array<binary>").alias("path"), "rest", "first", "n", "ids"), "trie-conversations")
    containers, heads = [], []
    while True:
        crowded = stored(
            rows.groupBy("head").agg(
                F.count_if(F.size("rest") > 0).alias("held"), F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"),
                F.count_distinct(F.get("rest", F.lit(0))["id"]).alias("n_children"), F.first("depth").alias("depth"),
                F.first("words").alias("words"), F.first("parent").alias("parent_conv_id"), F.first("path").alias("path"),
            ).where(F.col("held") > HELD_CONVERSATIONS), "trie-heads")
        if crowded.isEmpty():
            break
        heads.append(crowded)
        containers.append(rows.join(crowded.select("head"), "head", "left_anti"))
        inside = rows.join(crowded.select("head", F.col("conv_id").alias("above")), "head")
        containers.append(inside.where(F.size("rest") == 0).withColumn("burst", F.lit(True)).select(rows.columns))
        turn = F.get("rest", F.lit(0))
        rows = stored(inside.where(F.size("rest") > 0).select(
            F.unhex(F.md5(F.concat("head", turn["id"]))).alias("head"), (F.col("depth") + 1).alias("depth"), turn["words"].alias("words"),
            F.col("above").alias("parent"), "burst", F.concat("path", F.array("head")).alias("path"),
            F.slice("rest", F.lit(2), F.size("rest")).alias("rest"), "first", "n", "ids"), "trie-containers")
    for more in containers:
        rows = rows.unionByName(more)
    ordered = (rows.select("head", "depth", "words", "parent", "burst", "rest", "first", "n", "ids")
               .repartition("head").sortWithinPartitions("head", "rest", "first"))
    swept = ordered.mapInArrow(_sweep_batches, f"{_NODE_SCHEMA}, head binary, burst boolean")
    if not heads:
        return swept.select(*NODE)
    swept = stored(swept, "trie-nodes")
    upper = heads[0]
    for more in heads[1:]:
        upper = upper.unionByName(more)
    nodes = swept.where("NOT coalesce(burst, false)").select(*NODE)
    return nodes.unionByName(_upper_nodes(upper, swept, rows))
