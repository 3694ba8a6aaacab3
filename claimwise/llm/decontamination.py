"""Documents that contain passages of a benchmark, found by winnowing.

The smallest hash among every six neighbouring runs of five words is a fingerprint, so two
texts that share ten words in a row always share a fingerprint inside them. Documents' and
benchmark's fingerprints are joined, and each hit is extended to the ten-word windows around
it, which must match as a whole. A bitmap of the benchmark's fingerprints, of bounded size,
goes to all tasks first, so that only fingerprints that probably match are ever moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.files import ROW, keyed_rows, stored
from claimwise.llm.hashing import WORDS, runs

WINDOW = 10  # words in a row that count as a shared passage
RUN = 5  # words in a fingerprint
MAX_BITMAP_LONGS = 1 << 20  # 8 MB
SPANS = "array<struct<print:long,span:long,start:int,length:int>>"
_SEPARATE = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256)).lower()


def separate_words(text: bytes | None) -> list[bytes]:
    """A text's words: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_SEPARATE).split()


def word_hashes(text: bytes | None) -> np.ndarray:
    return WORDS.of(separate_words(text))


def fingerprints(prints: np.ndarray) -> np.ndarray:
    """Positions of the runs that are the smallest of some window; equal ones all count."""
    w = WINDOW - RUN + 1
    if len(prints) < w:
        return np.empty(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(prints, w)
    smallest = lowest[:, 0].copy()
    for i in range(1, w):
        np.minimum(smallest, lowest[:, i], out=smallest)
    best = np.zeros(len(prints), np.uint64)  # the largest of the minima of windows around a run
    for i in range(w):
        np.maximum(best[i:i + len(smallest)], smallest, out=best[i:i + len(smallest)])
    return np.flatnonzero(best == prints)


def spans_of(words: np.ndarray, short: list[int], known=None) -> tuple[np.ndarray, ...]:
    """Columns print, span, start, length: every window around every fingerprint that `known`
    passes, and every run as long as one of the benchmark's short items."""
    prints = runs(words, RUN)
    at = fingerprints(prints)
    if known is not None:
        at = at[known(prints[at])]
    start = (at[:, None] - np.arange(WINDOW - RUN + 1)).ravel()
    of = np.repeat(prints[at], WINDOW - RUN + 1)
    fits = (start >= 0) & (start <= len(words) - WINDOW)
    start, of = start[fits], of[fits]
    columns = [(of, runs(words, WINDOW)[start] if len(start) else of, start, np.full(len(start), WINDOW))]
    for length in short:
        whole = runs(words, length)
        at = np.arange(len(whole)) if known is None else np.flatnonzero(known(whole))
        columns.append((whole[at], whole[at], at, np.full(len(at), length)))
    return tuple(np.concatenate(c) for c in zip(*columns))


def _span_batch(spans: list[tuple], first: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    offsets = np.concatenate(([0], np.cumsum([len(s[0]) for s in spans]))).astype(np.int32)
    flat = [np.concatenate(c) for c in zip(*spans)]
    fields = [pa.array(flat[0].view(np.int64)), pa.array(flat[1].view(np.int64)),
              pa.array(flat[2].astype(np.int32)), pa.array(flat[3].astype(np.int32))]
    values = pa.StructArray.from_arrays(fields, ["print", "span", "start", "length"])
    return pa.RecordBatch.from_arrays([*first, pa.ListArray.from_arrays(pa.array(offsets), values)], names)


def benchmark_spans(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The windows of every item by fingerprint: print, span, length, item. An item with fewer
    words than a window is one window; one without words has none."""
    def scan(batches):
        for batch in batches:
            spans = []
            for text in batch.column(1).to_pylist():
                words = word_hashes(text)
                if len(words) >= WINDOW:
                    spans.append(spans_of(words, []))
                else:
                    spans.append(spans_of(words, [len(words)] if len(words) else []))
            if spans:
                yield _span_batch(spans, [batch.column(0)], ["item", "s"])

    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    return (rows.mapInArrow(scan, f"item string, s {SPANS}")
            .select("item", F.inline("s")).select("print", "span", "length", "item").distinct())


def build_bitmap(prints: DataFrame) -> np.ndarray:
    """Two bits of one long for each fingerprint. The longs are filled by Spark, and at most
    MAX_BITMAP_LONGS come back; a larger benchmark only makes more false hits."""
    size = min(MAX_BITMAP_LONGS, 1 << max(8, (2 * prints.count()).bit_length()))
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("print", s).bitwiseAND(F.lit(63)).cast("int"))
           for s in (0, 6)]
    filled = prints.groupBy(F.shiftright("print", 12).bitwiseAND(F.lit(size - 1)).alias("at")).agg(
        F.bit_or(bit[0].bitwiseOR(bit[1])).alias("bits")).toPandas()
    bitmap = np.zeros(size, np.uint64)
    bitmap[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    one, low = np.uint64(1), np.uint64(63)
    mask = (one << (prints & low)) | (one << ((prints >> np.uint64(6)) & low))
    return bitmap[(prints >> np.uint64(12)) & np.uint64(len(bitmap) - 1)] & mask == mask


def _covered(spans: Column) -> Column:
    """How many words lie in any of the (start, length) spans."""
    def add(a: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        new = F.greatest(end - F.greatest(a["end"], s["start"]), F.lit(0))
        return F.struct((a["n"] + new).alias("n"), F.greatest(a["end"], end).alias("end"))

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(spans), zero, add, lambda a: a["n"]).cast("long")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: n_words, the spans of words shared with the benchmark, n_hit (words in any
    of them) and the items they are from.

    A null or empty text has no words. Repeated rows and ids are judged row by row, and an empty
    benchmark leaves every document clean. Whole texts are read, and no passage is too frequent
    to be joined: a document meets each window of the benchmark at most once for each place.
    """
    spark = docs.sparkSession
    items = stored(benchmark_spans(benchmark), "benchmark-spans")
    bitmap = spark.sparkContext.broadcast(build_bitmap(items.select("print").distinct()))
    short = sorted(r[0] for r in items.select("length").distinct().collect() if r[0] < WINDOW)

    def scan(batches):
        known = bitmap.value
        for batch in batches:
            words = [word_hashes(t) for t in batch.column(1).to_pylist()]
            if words:
                spans = [spans_of(w, short, lambda p: in_bitmap(known, p)) for w in words]
                yield _span_batch(spans, [batch.column(0), pa.array([len(w) for w in words], pa.int64())],
                                  ["id", "n_words", "s"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    scanned = stored(rows.mapInArrow(scan, f"id {id_type}, n_words long, s {SPANS}")
                     .withColumn("row", F.monotonically_increasing_id()), "document-spans")
    hits = (scanned.where(F.size("s") > 0).select("row", F.inline("s"))
            .join(items, ["print", "span", "length"])
            .groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                                F.collect_set("item").alias("items")))
    return scanned.drop("s").join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.sort_array("items"), F.array().cast("array<string>")).alias("items"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, with their columns as they were.

    Rows are judged one by one, so that id_col may hold nulls and repeats."""
    rows = keyed_rows(docs)
    hit = find_contamination(rows, benchmark, ROW, text_col).where("n_hit > 0").select(ROW)
    return rows.join(hit, ROW, "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's overlap with the benchmark: which texts would teach the test answers."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                               spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
