import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwise.llm import language_model as lm


def words(text):
    return (text or "").lower().split() + ["\0"]


@pytest.mark.parametrize("frequent", (5, 1 << 20))  # with fewer words broadcast, the others are joined
def test_counts_and_base_score_are_exact(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    rng = random.Random(1)
    texts = [" ".join(f"W{int(rng.paretovariate(0.8))}" for _ in range(rng.randrange(40))) for _ in range(60)] + [None, "new words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(w for t in texts[:40] for w in words(t))
    total = sum(seen.values())
    for r in lm.score_texts(docs, docs.where("doc_id < 40")).collect():
        own = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
        assert r.score < 0


def test_filter_returns_counts_to_a_power_of_two():
    rng = np.random.default_rng(2)
    grams, counts = rng.integers(0, 1 << 63, 1000).astype(np.uint64), rng.integers(1, 1000, 1000)
    got = lm.FrequencyFilter(np.stack([lm.FrequencyFilter.fill(grams, counts)])).counts(grams)
    assert (got >= counts / 2).all() and np.mean(got <= counts * 1.5) > 0.9


def test_filter_grows_with_the_ngrams(spark, monkeypatch):
    monkeypatch.setattr(lm, "BITS_PER_ENTRY", 1 << 20)  # so that a few n-grams need a filter of 75 MB
    counted = spark.range(600).select(F.xxhash64("id").alias("gram"), F.lit(1).cast("long").alias("n"))
    grams = np.array([r.gram for r in counted.collect()]).view(np.uint64)
    assert (lm.build_filter(counted).counts(grams) >= 1).all()


def test_texts_like_the_corpus_score_higher(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat and slept") for i in range(20)] + [(99, "the mat slept cat and on the sat")],
                                 "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_texts(docs, docs.where("doc_id < 20")).collect()}
    assert score[0] > score[99] + 1


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "a b"), (1, "c d"), (2, "a b"), (3, "a d")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_texts(docs, docs.where("doc_id < 2")).collect()}
    assert score[2] > score[3] + 0.2


def test_odd_rows_and_nothing_to_learn_from(spark, odd_docs):
    assert lm.score_texts(odd_docs, odd_docs).count() == odd_docs.count()
    got = lm.score_texts(odd_docs, odd_docs.limit(0)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in got)
    assert lm.score_texts(odd_docs.limit(0), odd_docs).count() == 0
