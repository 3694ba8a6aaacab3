import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimwise.llm import manifest as m


def sha(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """All levels of a tree, in full."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        start = i - i % 8
        found.append(("".join(level[start:i]), "".join(level[i + 1:start + 8])))
        i //= 8
    return found


@pytest.mark.parametrize("n", (1, 2, 8, 9, 64, 65, 600))
def test_a_block_fetches_just_what_its_proofs_lack(n):
    levels = tree([sha(str(i)) for i in range(n)])
    rng = random.Random(n)
    for _ in range(20):
        first = rng.randrange(n)
        last = rng.randrange(first, n)
        missing = m.missing_nodes(first, last, n)
        known = {(0, i): levels[0][i] for i in range(first, last + 1)} | {(v, i): levels[v][i] for v, i in missing}
        assert len(known) == last - first + 1 + len(missing)
        m.hash_above(known, first, last, n)
        assert known[len(levels) - 1, 0] == levels[-1][0]
        needed = {(v, k) for i in range(first, last + 1) for v in range(len(levels) - 1)
                  for k in range(i // 8 ** v // 8 * 8, min(i // 8 ** v // 8 * 8 + 8, len(levels[v])))}
        assert needed <= set(known) and set(missing) <= needed


@pytest.mark.parametrize("sizes", ({None: 3, "a": 1, "b": 700, "ü": 8}, {"x": 1}, {"x": 9}, {f"g{i:02}": 2 for i in range(20)}))
def test_manifest_equals_the_full_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(m, "BLOCK_BITS", 4)
    rows = [(None if i == 1 else i, g, f"text {i}" if i % 7 else None) for g, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])  # a row may repeat
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, lang string, root string").repartition(5)
    got = m.prove_rows(df, m.row_digest(F.col("id"), F.col("root")), "id", "lang")
    assert got.columns == ["id", "lang", "digest", "group_root", "root", "proof"]

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for i, g, text in rows:
        groups.setdefault(g, []).append((i is not None, i or 0, sha(field(i) + field(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, _, d in sorted(groups[g])]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    expected = sorted((d, trees[g][-1][0], top[-1][0], str(siblings(trees[g], k) + siblings(top, order.index(g))))
                      for g in order for k, (_, _, d) in enumerate(sorted(groups[g])))
    assert sorted((r.digest, r.group_root, r.root, str([(s.before, s.after) for s in r.proof])) for r in got.collect()) == expected
    folded = got.select((m.fold_proof(F.col("digest"), F.col("proof")) == F.col("root")).alias("ok"),
                        (m.fold_proof(F.sha2("digest", 256), F.col("proof")) == F.col("root")).alias("forged")).distinct().collect()
    assert [tuple(r) for r in folded] == [(True, False)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, lang string")
    assert m.prove_rows(df, m.row_digest(F.col("id")), "id", "lang").count() == 0
