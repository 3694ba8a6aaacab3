import random
from hashlib import sha256

import pytest

from claimwise.llm import prefix_trie as pt


def nodes_of(conversations):
    """Every node by brute force, from {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)

    def row(prefix):
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        return (min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                sum(len(p) == len(prefix) + 1 for p in below), len(childless), saved, sha256(ends.encode()).hexdigest())

    return sorted(map(row, members), key=str)


@pytest.mark.parametrize("held", (1, 12, 1 << 12))
def test_nodes_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(pt, "HELD_CONVERSATIONS", held)
    monkeypatch.setattr(pt, "IDS_TOGETHER", 16)
    rng = random.Random(held)
    says = [("user", "hi there"), ("user", ""), ("", "hi there"), ("assistant", "a  b\nc"), ("user", "hi"), ("userh", "i")]  # made up for the test
    conversations = {c: [rng.choice(says) for _ in range(rng.randrange(5))] for c in range(-20, 60)}
    conversations |= {c: [says[0], says[3], says[4]] for c in range(100, 180)}  # many copies
    conversations[500] = [says[0]] * 300
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(c, None, None, None) for c in conversations]
    rng.shuffle(rows)
    got = pt.conversation_trie(spark.createDataFrame(rows, "conv_id long, position int, role string, text string").repartition(3))
    assert got.columns == pt.NODE
    assert sorted((tuple(r) for r in got.collect()), key=str) == nodes_of(conversations)


def test_numbers_turns_of_odd_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "first"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 1, "user", "x"), (2, 5, "user", None)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, position int")
    assert sorted(map(tuple, pt.number_turns(df).collect())) == [
        (1, 1, "", "first"), (1, 2, "user", "a"), (1, 3, "user", "a"), (1, 4, "user", "b"), (2, 1, "user", "")]
    assert pt.conversation_trie(pt.number_turns(df.limit(0))).count() == 0
