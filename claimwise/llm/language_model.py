"""Scores texts by a bigram model whose counts live in a log-frequency Bloom filter.

An n-gram that occurs about 2^(q-1) times is put into the filter with the levels 1 to q. A count
is read by asking for level 1, 2, ... until one is missing, so the filter needs a few bits for
each n-gram and no keys, and its rare false hits can only raise a count by a level. The filter
goes to all workers as a broadcast. It holds every counted n-gram, so it grows with the corpus:
by BITS_PER_ENTRY for each n-gram and level.

The exact add-one unigram score comes from the same counts: the most frequent words are
broadcast, and a text's other words meet their counts in a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.counts import most_frequent
from claimwise.llm.files import stored
from claimwise.llm.hashing import ODD, WORDS, mix
from claimwise.llm.toxicity import held_out

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for what precedes its first word
SEGMENT_BITS = 1 << 17  # an n-gram's bits all lie in one segment
BITS_PER_ENTRY = 12
HASHES = 4
FREQUENT_WORDS = 1 << 19
TOKENS_AT_ONCE = 1 << 18


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' tokens one after another, and where each text starts. Words are separated by
    ASCII white space, with A-Z in lower case; every text ends with END."""
    found = [np.append(WORDS.of((t or b"").lower().split()), END) for t in texts]
    return np.concatenate(found), np.concatenate(([0], np.cumsum([len(f) for f in found])))


def pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; texts follow one another, END before each."""
    before = np.concatenate(([END], words[:-1]))
    return mix(before * ODD + words)


def _pieces(texts: list[bytes | None]):
    """Slices of the list that hold about TOKENS_AT_ONCE tokens each."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or b"") // 6 + 1
        if size > TOKENS_AT_ONCE or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, size = i + 1, 0


def count_ngrams(texts: DataFrame) -> DataFrame:
    """pair (whether it is a bigram), gram (its hash) and n over a table of one binary column."""
    def scan(batches):
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for piece in _pieces(rows):
                words, _ = tokens(rows[piece])
                for is_pair, grams in ((False, words), (True, pairs(words))):
                    gram, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(gram), is_pair)), pa.array(gram.view(np.int64)), pa.array(n.astype(np.int64))],
                        ["pair", "gram", "n"])

    return stored(texts.mapInArrow(scan, "pair boolean, gram long, n long").groupBy("pair", "gram")
                  .agg(F.sum("n").alias("n")), "ngram-counts")


def _levels(n: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(n)).astype(np.int64) + 1


class FrequencyFilter:
    """Quantised counts by n-gram hash, read by repeated membership probes."""

    def __init__(self, segments: np.ndarray):
        self._bits = segments  # a row of bytes for each segment

    @staticmethod
    def position(hashes: np.ndarray, k: int) -> np.ndarray:
        """One of the HASHES bits of n-grams within their segments, given their hashes at a level."""
        shift = np.uint64(16 * k)
        return (((hashes >> shift) ^ (hashes << np.uint64(1)) * (shift + np.uint64(1))) & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)

    @staticmethod
    def fill(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The bytes of a segment that holds these n-grams."""
        bits, levels = np.zeros(SEGMENT_BITS, np.uint8), _levels(counts)
        for level in range(1, int(levels.max(initial=0)) + 1):
            hashes = mix(grams[levels >= level] ^ np.uint64(level << 56))
            for k in range(HASHES):
                bits[FrequencyFilter.position(hashes, k)] = 1
        return np.packbits(bits)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """About how often each n-gram occurred; 0 if it is not in the filter."""
        level, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        segment = grams.view(np.int64) % len(self._bits)
        for q in range(1, 64):
            hashes = mix(grams[left] ^ np.uint64(q << 56))
            for k in range(HASHES):  # about half of what isn't there ends at each probe
                p = self.position(hashes, k)
                there = (self._bits[segment[left], p >> 3] >> (7 - (p & 7)).astype(np.uint8) & 1).astype(bool)
                left, hashes = left[there], hashes[there]
            if not len(left):
                break
            level[left] = q
        return np.where(level > 1, 1.44 * 2.0 ** (level - 1), level)  # 1.44: the mean of a level's counts


def build_filter(counted: DataFrame) -> FrequencyFilter:
    """The filter over counted n-grams; each segment is filled by one task and is all that returns."""
    entries = counted.agg(F.coalesce(F.sum(F.floor(F.log2("n")) + 1), F.lit(0))).first()[0]
    segments = max(1, -(-entries * BITS_PER_ENTRY // SEGMENT_BITS))

    def fill(key, rows):
        bits = FrequencyFilter.fill(rows["gram"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy())
        return pd.DataFrame({"segment": [key[0]], "bits": [bits.tobytes()]})

    filled = (counted.withColumn("segment", F.pmod("gram", F.lit(segments)).cast("int"))
              .select("segment", "gram", "n").groupBy("segment").applyInPandas(fill, "segment int, bits binary").toArrow())
    table = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for s, b in zip(filled["segment"], filled["bits"]):
        table[s.as_py()] = np.frombuffer(b.as_buffer(), np.uint8)
    return FrequencyFilter(table)


def score_texts(docs: DataFrame, learned: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document of docs: n_tokens, n_known, train_tokens, base_score and score, with the counts
    taken from the texts of learned.

    score is the log10 probability of the text: each token's count after its predecessor, mixed
    with its overall count. base_score is the exact unigram score with one added to every count.
    A null or empty text is its end alone. Repeated rows are scored one by one, and with nothing
    to learn from every token is unknown.
    """
    spark = docs.sparkSession
    counted = count_ngrams(learned.select(F.col(text_col).cast("binary")))
    known = counted.where("NOT pair").select("gram", "n")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # how often a token's pair occurred elsewhere: the weight of pairs against single words
    again = (counted.where("pair AND n > 1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1) / (total + 2)
    top, top_n = most_frequent(known, "gram", FREQUENT_WORDS)
    shared = spark.sparkContext.broadcast((build_filter(counted), top, top_n))

    def score(words: np.ndarray, counts: FrequencyFilter) -> np.ndarray:
        """Each token's log10 probability."""
        word, word_at = np.unique(words, return_inverse=True)
        pair, pair_at = np.unique(pairs(words), return_inverse=True)
        alone = counts.counts(word)
        single = ((alone + 1) / (total + distinct + 1))[word_at]
        before = np.concatenate(([alone[word_at[-1]]], alone[word_at[:-1]]))  # the last token is an END too
        together = np.minimum(counts.counts(pair)[pair_at], before)
        return np.log10(again * together / np.maximum(before, 1) + (1 - again) * single)

    def scan(batches):
        counts, frequent, frequent_n = shared.value
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for piece in _pieces(rows):
                words, starts = tokens(rows[piece])
                at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
                found = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
                n = np.where(found, frequent_n[at], 0) if len(frequent) else np.zeros(len(words))
                sums = [np.add.reduceat(x, starts[:-1]) for x in (np.log10(n + 1.0), found.astype(np.int64), score(words, counts))]
                rare = np.concatenate(([0], np.cumsum(~found)))[starts].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[piece.start:piece.stop], pa.array(np.diff(starts)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~found].view(np.int64)))],
                    ["id", "n_tokens", "logs", "known", "score", "rare"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scanned = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        scan, f"id {id_type}, n_tokens long, logs double, known long, score double, rare array<long>")
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    if distinct > len(top):
        rest = (scanned.select("row", F.explode("rare").alias("gram")).join(known, "gram")
                .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"), F.count("*").alias("more_known")))
        scanned = scanned.drop("rare").join(rest, "row", "left")
    else:  # every known word was broadcast
        scanned = scanned.withColumns({"more_logs": F.lit(0.0), "more_known": F.lit(0)})
    return scanned.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1.0)))
        .alias("base_score"), "score")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    test = held_out(parts=7, part=2)
    scored = score_texts(docs, docs.where(~test))
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
