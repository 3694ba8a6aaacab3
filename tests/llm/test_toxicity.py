import random

from claimwise.llm import toxicity


def corpus(rng, n):
    """Made-up texts; the toxic ones hold one of a few words somewhere."""
    for i in range(n):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 120))]
        toxic = int(i % 3 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grubnak", "grubnaks", "zorvil"]))
        yield i, " ".join(words), toxic


def test_held_out_accuracy(spark):
    rows = list(corpus(random.Random(8), 1200))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(7, None)], "doc_id long, toxic int")
    net = toxicity.train_on_labels(docs, labels.where("doc_id < 900"))
    got = toxicity.score_toxicity(docs.where("doc_id >= 900"), net).collect()
    assert sum(r.predicted == rows[r.doc_id][2] for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_odd_rows_and_missing_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    net = toxicity.train_on_labels(odd_docs, none)
    got = toxicity.score_toxicity(odd_docs, net).collect()
    assert len(got) == odd_docs.count() and all(r.predicted == 0 for r in got)
    assert toxicity.score_toxicity(odd_docs.limit(0), net).count() == 0
