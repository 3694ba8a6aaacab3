import random
import re

from claimwise.llm import near_duplicates as nd


def brute_force(docs, size, pct):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        k = min(size, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= pct * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def changed(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    docs = []
    for _ in range(6):  # families of texts made up for the test, with zero to eight changed words
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((60, 150, 400)))]
        docs += [" ".join(changed(base, rng.randrange(9), rng)) for _ in range(25)]
    docs += ["a b", "A  b", "a", None, "", " \n"]
    rows = list(enumerate(docs))
    got = nd.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(rows, 4, 80)


def test_rows_with_one_id_or_none(spark):
    """Texts made up for the test: two under one id, each with a near copy, and copies without an id."""
    a, b, c = ([f"{x}{i}" for i in range(100)] for x in "abc")
    near = lambda words: " ".join(words[:-1] + ["other"])
    rows = [(5, " ".join(a)), (5, " ".join(b)), (3, near(a)), (9, near(b)), (None, " ".join(c)), (None, near(c)), (None, near(b))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = nd.link_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 3), (3, 3), (5, 3), (5, 3), (9, 3)]
    kept = [tuple(r) for r in nd.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {rows[1], rows[2]} < set(kept) and {rows[4], rows[5]} & set(kept)


def test_texts_are_looked_up_by_a_stored_list_of_nodes(spark, monkeypatch):
    """Spark can't know how short a computed list is, and would move every text to join it."""
    plans, store = {}, nd.stored

    def spy(rows, name):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        return store(rows, name)

    monkeypatch.setattr(nd, "stored", spy)
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "x y z")], "id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in nd._confirmed(pairs, docs.withColumn("text", docs["text"].cast("binary")), 4, 80).collect()] == [(1, 2)]
    assert "explode" not in plans["texts"]


def test_odd_rows_and_empty_table(spark, odd_docs):
    got = nd.link_near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    found = {r.doc_id: r for r in got}
    assert [found[i].component_id for i in (0, 1, 2, 3, 5, 6, 7, 8)] == [0, 1, 2, 3, 5, 5, 7, 7]
    assert found[None].component_id is None and found[0].n_shingles == 0
    kept = nd.drop_near_duplicates(odd_docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == odd_docs.columns and {6, 8}.isdisjoint(ids)
    assert ids.count(3) == 1 and ids.count(None) == 1  # a repeated row stays once
    assert nd.link_near_duplicates(odd_docs.limit(0)).count() == 0
