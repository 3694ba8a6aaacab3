import random

from claimwise.llm import decontamination as dc


def brute_force(text, items):
    words = [w.decode() for w in dc.separate_words(text.encode() if text else None)]
    hit, found = set(), set()
    for item, other in items:
        theirs = [w.decode() for w in dc.separate_words(other.encode() if other else None)]
        size = min(dc.WINDOW, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_shared_passages_match_brute_force(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(500)}"
    items = [(f"q{i}", " ".join(word() for _ in range(rng.choice((3, 9, 10, 11, 40))))) for i in range(30)]
    items += [("empty", ""), ("null", None), ("twice", "a a a a a a a a a a a a a")]
    docs = []
    for i in range(80):
        text = [word() for _ in range(60)]
        if i % 2:
            part = items[rng.randrange(30)][1].split()
            text[20:20] = part[:rng.randrange(len(part)) + 1]
        docs.append((i, " ".join(text).upper() if i % 5 == 0 else ", ".join(text)))
    docs += [(100, None), (101, ""), (102, "a " * 30), (103, items[0][1])]
    got = dc.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got.collect()} == {i: brute_force(t, items) for i, t in docs}


def test_rows_without_an_id_are_dropped_too(spark):
    docs = spark.createDataFrame([(None, "one two three four"), (None, "other"), (1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "two three")], "item_id string, text string")
    assert [r.text for r in dc.drop_contaminated(docs, items).collect()] == ["other"]


def test_odd_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([("q", "same text twice")], "item_id string, text string")
    clean = dc.drop_contaminated(odd_docs, items)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count() - 2
    assert dc.drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert dc.find_contamination(odd_docs.limit(0), items).count() == 0
