import random
import re
from collections import Counter

from pyspark.sql import functions as F

from claimwise.llm import quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark, odd_docs):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "#d ", " e\t", "\U0001F600 "]) for _ in range(rng.randrange(80))) for _ in range(150)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_docs.select("text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality.count_texts(docs.withColumn("t", F.col("text"))).collect():
        assert tuple(r[n] for n in names) == brute_force(r.t)


def test_order_changes_no_verdict(spark, odd_docs):
    prose = " ".join(f"word{i}" for i in range(200))
    docs = odd_docs.unionByName(spark.createDataFrame([(50, prose, "", 0.0), (51, prose + " #" * 90, "", 0.0)], odd_docs.schema))
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [50]
    count = quality.counts_of(F.col("text"))
    for rules in (quality.DEFAULT_RULES, quality.DEFAULT_RULES[::-1]):
        assert docs.where(quality.first_broken_rule(count, rules).isNull()).count() == 1
    assert quality.drop_low_quality(docs.limit(0)).count() == 0
