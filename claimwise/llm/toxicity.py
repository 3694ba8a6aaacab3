"""A small convolutional network that scores texts for toxicity.

A word's vector is the mean of the hashed vectors of the word and of its first letters, so that
new endings of known words are recognised. Filters one, two and three words wide slide over the
whole text; the largest response of each goes into a logistic score. The network is trained in
numpy on a bounded sample of labelled texts. Its thresholds are set for each language, which is
told from the text's own function words, and the score is shifted so that 0.5 is the threshold.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.decontamination import separate_words

TRAINING_DOCS = 2500  # at most this many texts of each label are learned from
BUCKETS = 1 << 17
DIMENSIONS = 8
FILTERS = 8  # for each width
WIDTHS = (1, 2, 3)
EPOCHS = 6
PREFIXES = (5, 4)  # bytes at the start of a word that have a vector of their own
#: Frequent words that tell the language of a text.
FUNCTION_WORDS = {
    "en": "the of and to is for with that this are",
    "de": "der die und ist das den von mit ein nicht",
    "fr": "le les des est une pour dans qui sur et",
    "es": "el los las del por con para una se y",
}
_LANGUAGE = {w.encode(): i + 1 for i, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}
CACHED_WORDS = 1_000_000


class _Features(dict):
    """The buckets of a word and of its beginnings in one number, with its language above them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = zlib.crc32(word) % BUCKETS
        for i, n in enumerate(PREFIXES, 1):
            value |= zlib.crc32(b"^" + word[:n]) % BUCKETS << 17 * i
        self[word] = value = value | _LANGUAGE.get(word, 0) << 51
        return value


_FEATURES = _Features()  # one for each process, kept between tasks


def word_features(text: bytes | None) -> np.ndarray:
    words = separate_words(text)
    return np.fromiter(map(_FEATURES.__getitem__, words), np.int64, len(words))


def buckets(features: np.ndarray) -> np.ndarray:
    """A row of buckets for each word."""
    return np.stack([(features >> 17 * i) & (BUCKETS - 1) for i in range(1 + len(PREFIXES))], axis=1)


def language(features: np.ndarray) -> int:
    """The language with the most function words in the text, from 1; 0 if there are none."""
    counts = np.bincount(features >> 51, minlength=len(FUNCTION_WORDS) + 1)
    counts[0] = 0
    return int(counts.argmax())


@dataclass
class Network:
    """The weights. Filters are stored as one matrix with a block of columns for each width and offset."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    thresholds: np.ndarray  # logits by language

    def pooled(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in a text, at least 0, and where it is."""
        ids = buckets(features)
        words = self.vectors[ids[:, 0]]
        for i in range(1, ids.shape[1]):
            words = words + self.vectors[ids[:, i]]
        each = (words / ids.shape[1]) @ self.filters
        best, at, column = np.zeros(FILTERS * len(WIDTHS), np.float32), np.full(FILTERS * len(WIDTHS), -1), 0
        for k, width in enumerate(WIDTHS):
            n = len(each) - width + 1
            if n > 0:
                total = each[:n, column:column + FILTERS].copy()
                for i in range(1, width):
                    total += each[i:i + n, column + i * FILTERS:column + (i + 1) * FILTERS]
                where = total.argmax(axis=0)
                top = total[where, np.arange(FILTERS)] + self.bias[k * FILTERS:(k + 1) * FILTERS]
                best[k * FILTERS:(k + 1) * FILTERS] = np.maximum(top, 0)
                at[k * FILTERS:(k + 1) * FILTERS] = np.where(top > 0, where, -1)
            column += width * FILTERS
        return best, at

    def logit(self, features: np.ndarray) -> float:
        return float(self.pooled(features)[0] @ self.out + self.out_bias)

    def score(self, text: bytes | None) -> float:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        features = word_features(text)
        return float(1 / (1 + np.exp(-np.clip(self.logit(features) - self.thresholds[language(features)], -30, 30))))


def _start(texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """Random weights, but for a first dimension that tells how much likelier a bucket is in toxic
    texts: among hundreds of words, the filters then look at the telling ones from the start."""
    seen = np.full((2, BUCKETS), 0.5)
    for features, label in zip(texts, toxic):
        seen[label, np.unique(buckets(features))] += 1
    share = seen / (np.bincount(toxic, minlength=2)[:, None] + 1)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = np.log(share[1] / share[0])
    filters = rng.normal(0, 0.1, (DIMENSIONS, FILTERS * sum(WIDTHS))).astype(np.float32)
    filters[0] = np.abs(filters[0]) + 0.3
    n = FILTERS * len(WIDTHS)
    return Network(vectors, filters, np.full(n, -0.5, np.float32), np.full(n, 0.1, np.float32), -1.0,
                   np.zeros(len(FUNCTION_WORDS) + 1))


def _learn(net: Network, texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator, rate: float = 0.02) -> None:
    """Gradient steps text by text; through max pooling a step reaches only the chosen windows."""
    for epoch in range(EPOCHS):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(texts)):
            best, at = net.pooled(texts[i])
            error = 1 / (1 + np.exp(-np.clip(best @ net.out + net.out_bias, -30, 30))) - toxic[i]
            back = error * net.out
            net.out -= step * error * best
            net.out_bias -= step * error
            if abs(error) < 0.01:
                continue
            column = 0
            for k, width in enumerate(WIDTHS):
                for f in range(FILTERS):
                    j = k * FILTERS + f
                    if at[j] < 0:
                        continue
                    net.bias[j] -= step * back[j]
                    ids = buckets(texts[i][at[j]:at[j] + width])
                    for o in range(width):
                        c = column + o * FILTERS + f
                        word = net.vectors[ids[o]].mean(axis=0)
                        net.vectors[ids[o]] -= step * back[j] * net.filters[:, c] / ids.shape[1]
                        net.filters[:, c] -= step * back[j] * word
                column += width * FILTERS


def _calibrate(net: Network, texts: list[np.ndarray], toxic: np.ndarray) -> None:
    """For each language the threshold with the fewest errors, in the middle of the widest choice;
    a language with fewer than 20 texts takes the threshold of all."""
    logits = np.array([net.logit(t) for t in texts])
    spoken = np.array([language(t) for t in texts])

    def best(chosen: np.ndarray) -> float:
        order = np.argsort(logits[chosen])
        value, label = logits[chosen][order], toxic[chosen][order]
        errors = np.concatenate(([0], np.cumsum(label))) + np.concatenate((np.cumsum((1 - label)[::-1])[::-1], [0]))
        edges = np.concatenate(([value[0] - 2], value, [value[-1] + 2]))
        least = np.flatnonzero(errors == errors.min())
        widest = least[np.argmax(edges[least + 1] - edges[least])]
        return float((edges[widest] + edges[widest + 1]) / 2)

    net.thresholds[:] = best(np.ones(len(texts), bool))
    for lang in range(len(net.thresholds)):
        if (spoken == lang).sum() >= 20 and 0 < toxic[spoken == lang].mean() < 1:
            net.thresholds[lang] = best(spoken == lang)


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> Network:
    """Fit a network to word features and 0/1 labels; a fifth of the texts sets the thresholds.
    Without texts of both labels every text gets a score below 0.5."""
    rng = np.random.default_rng(seed)
    kept = [i for i, t in enumerate(texts) if len(t)]
    texts, toxic = [texts[i] for i in kept], np.asarray(toxic, np.int64)[kept]
    if len(set(toxic.tolist())) < 2:
        net = _start([], np.zeros(0, np.int64), rng)
        net.out[:] = 0
        return net
    held = rng.random(len(texts)) < 0.2
    fit = [t for t, h in zip(texts, held) if not h]
    net = _start(fit, toxic[~held], rng)
    _learn(net, fit, toxic[~held], rng)
    if len(set(toxic[held].tolist())) == 2:
        _calibrate(net, [t for t, h in zip(texts, held) if h], toxic[held])
    return net


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_label: int = TRAINING_DOCS) -> Network:
    """A network learned from at most per_label texts of each label, chosen by a hash of their id.

    Only this bounded sample leaves the cluster, as word features; null labels are left out.
    """
    chosen = None
    for value in (0, 1):
        some = (labels.where(F.col(label_col) == value).select(F.col(id_col), F.col(label_col).cast("int").alias("_y"))
                .orderBy(F.xxhash64(id_col), id_col).limit(per_label))
        chosen = some if chosen is None else chosen.unionByName(some)

    def scan(batches):
        for batch in batches:
            features = [word_features(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tobytes() for f in features], pa.binary())], ["y", "f"])

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("_t")).join(F.broadcast(chosen), id_col)
    found = rows.select("_y", "_t").mapInArrow(scan, "y int, f binary").toArrow()
    order = sorted(zip(found["y"].to_pylist(), found["f"].to_pylist()))  # whatever order the tasks ended in
    return train([np.frombuffer(f, np.int64) for _, f in order], np.array([y for y, _ in order], np.int64))


def score_toxicity(docs: DataFrame, net: Network, text_col: str = "text") -> DataFrame:
    """The rows with `score` (0 to 1) and `predicted` (1 from 0.5 on) for every whole text.

    Null and empty texts score as texts without any word. Other columns pass through, and
    columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score, na_action=None)

    return docs.withColumn("score", score(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0):
    """Whether a document is in the part of the corpus that is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, from a network that learns from four fifths of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return score_toxicity(docs, train_on_labels(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
