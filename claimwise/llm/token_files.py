"""Token ids in packed binary files, for training jobs that read them at random.

Every id takes as many bits as the largest id of the vocabulary needs. Ids are packed in
blocks that start on a byte, and the file ends with the blocks' offsets and the documents' ids
and starts, so that any range of tokens is read by opening the blocks that hold it and
unpacking them with numpy.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm import files
from claimwise.session import run_dir

BLOCK_IDS = 1 << 16
TRAILER = struct.Struct("<8sqqqqq")  # mark, bits, ids, ids in a block, blocks, documents
MARK = b"TOKBITS1"
NO_ID = -(1 << 63)  # stands for a null document id
CACHED_WORDS = 500_000


def _places(bits: int) -> list[tuple[int, int, int]]:
    """For each of eight ids, which fill whole bytes together: its first and last byte, and how
    many bits of the last byte follow it."""
    ends = [(k * bits // 8, ((k + 1) * bits - 1) // 8, (k + 1) * bits) for k in range(8)]
    return [(first, last, 8 * (last + 1) - end) for first, last, end in ends]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids with the given number of bits each, high bits first, filled up to a byte."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.ravel()[:len(ids)] = ids
    out = np.zeros((len(eights), bits), np.uint8)
    for k, (first, last, after) in enumerate(_places(bits)):
        wide = eights[:, k] << np.uint64(after)
        for j in range(first, last + 1):
            out[:, j] |= (wide >> np.uint64(8 * (last - j))).astype(np.uint8)
    return out.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first n ids of packed data."""
    packed = np.zeros((-(-n // 8), bits), np.uint8)
    used = np.frombuffer(data, np.uint8, -(-n * bits // 8))
    packed.ravel()[:len(used)] = used
    ids = np.empty((len(packed), 8), np.uint32)
    for k, (first, last, after) in enumerate(_places(bits)):
        wide = packed[:, first].astype(np.uint64)
        for j in range(first + 1, last + 1):
            wide = wide << np.uint64(8) | packed[:, j]
        ids[:, k] = wide >> np.uint64(after) & np.uint64((1 << bits) - 1)
    return ids.ravel()[:n]


class TokenWriter:
    """Writes documents' ids to a stream, one block at a time."""

    def __init__(self, out, bits: int):
        self._out, self._bits = out, bits
        self._held: list[np.ndarray] = []
        self._n_held = self._at = 0
        self._blocks, self._docs, self._starts = [], [], [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append(NO_ID if doc_id is None else doc_id)
        self._starts.append(self._starts[-1] + len(ids))
        self._held.append(ids)
        self._n_held += len(ids)
        if self._n_held >= BLOCK_IDS:
            held = np.concatenate(self._held)
            whole = len(held) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._write(held[i:i + BLOCK_IDS])
            self._held, self._n_held = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray) -> None:
        data = pack(ids, self._bits)
        self._out.write(data)
        self._blocks.append(self._at)
        self._at += len(data)

    def close(self) -> tuple[int, int]:
        """Finish the file; return its numbers of documents and tokens."""
        if self._n_held:
            self._write(np.concatenate(self._held))
        self._blocks.append(self._at)
        for table in (self._blocks, self._docs, self._starts):
            self._out.write(np.array(table, "<i8").tobytes())
        self._out.write(TRAILER.pack(MARK, self._bits, self._starts[-1], BLOCK_IDS, len(self._blocks) - 1, len(self._docs)))
        self._out.close()
        return len(self._docs), self._starts[-1]


class TokenFile:
    """A file of packed tokens. doc_ids and starts say which tokens are whose."""

    def __init__(self, uri: str):
        fs, path = files.locate(uri)
        self._in = fs.open_input_file(path)
        end = self._in.size() - TRAILER.size
        mark, self.bits, self.n_tokens, self._block, blocks, docs = TRAILER.unpack(self._in.read_at(TRAILER.size, end))
        if mark != MARK:
            raise ValueError(f"{uri} is not a token file")
        size = 8 * (blocks + docs + 2 + docs)
        tables = np.frombuffer(self._in.read_at(size, end - size), "<i8")
        self._offsets, self.doc_ids, self.starts = np.split(tables, [blocks + 1, blocks + 1 + docs])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from start up to stop, counted from the file's first token."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // self._block, (stop - 1) // self._block
        data = self._in.read_at(int(self._offsets[last + 1] - self._offsets[first]), int(self._offsets[first]))
        n = min(self.n_tokens, (last + 1) * self._block) - first * self._block
        return unpack(data, self.bits, n)[start - first * self._block:stop - first * self._block]

    def documents(self, at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, start and tokens of each document in order, reading about at_once tokens at a time."""
        i = 0
        while i < len(self.doc_ids):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + at_once, "right")) - 1)
            base, ids = int(self.starts[i]), self.tokens(int(self.starts[i]), int(self.starts[j]))
            for k in range(i, j):
                a, b = int(self.starts[k]), int(self.starts[k + 1])
                yield (None if self.doc_ids[k] == NO_ID else int(self.doc_ids[k])), a, ids[a - base:b - base]
            i = j


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word once.

    Such a tokenizer never joins what lies on both sides of a space that a visible character
    follows, so the pieces between those spaces can be encoded alone and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self._tokenizer.get_vocab_size() - 1).bit_length())
        self._known: dict[str, bytes] = {}  # a piece without the space before it, to its ids
        self._odd_space, self._cut = re.compile(r" (?!\S)"), re.compile(r" (?=\S)")
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._marks = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        tokens = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self._after_space = np.array([(t or "").startswith("\u0120") for t in tokens])  # how a space is spelled

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space some at a time; each begins at the next token with a space.
        Words with spaces before other white space or the end are encoded one by one."""
        spaced = [w for w in words if " " in w]
        self._known.update(zip(spaced, self._encode([" " + w for w in spaced])))
        words = [w for w in words if " " not in w]
        ids = b"".join(self._encode([" " + " ".join(words[i:i + 64]) for i in range(0, len(words), 64)]))
        cuts = np.append(4 * np.flatnonzero(self._after_space[np.frombuffer(ids, np.uint32)]), len(ids)).tolist()
        self._known.update(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. One that spells a token added to the vocabulary is encoded whole."""
        for i in range(0, len(texts), 256):
            parts = [[t] if self._marks.search(t) else self._cut.split(t) if self._odd_space.search(t) else t.split(" ") for t in texts[i:i + 256]]
            if len(self._known) > CACHED_WORDS:
                self._known.clear()
            self._learn(list(set().union(*(p[1:] for p in parts)).difference(self._known)))
            for first, p in zip(self._encode([p[0] for p in parts]), parts):
                yield np.frombuffer(first + b"".join(map(self._known.__getitem__, p[1:])), np.uint32)


_encoders: dict[str, WordEncoder] = {}  # one for each worker process, kept between its tasks


def word_encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append end_id, and write the ids in ascending order of id_col.

    Returns the table of files, in order, with the number of tokens in the files before each.
    A null text is an empty one; rows without an id come first; rows that repeat an id follow
    one another in any order. An empty table gives no file. tokenizer is the path of a byte-level
    tokenizer file that every worker can read.
    """
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))

    def write(batches):
        encoder, end, writer, name = word_encoder(tokenizer), np.array([end_id], np.uint32), None, None
        for batch in batches:
            if writer is None:
                name, out = files.create(folder, ".tokens")
                writer = TokenWriter(out, encoder.bits)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                writer.add(doc_id, np.concatenate((ids, end)))
        if writer is not None:
            n_docs, n_tokens = writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "documents": [n_docs], "tokens": [n_tokens]})

    listed = files.write_listed(rows, folder, write, "file string, documents long, tokens long")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return listed.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(listed: DataFrame) -> DataFrame:
    """Per document of the listed files: its id, the number of tokens before it, and its tokens' ids."""
    def read(batches):
        for batch in batches:
            for name, base in zip(*(c.to_pylist() for c in batch.columns)):
                docs, starts, ids, held = [], [], [], 0
                for doc_id, start, tokens in TokenFile(name).documents():
                    docs.append(doc_id), starts.append(base + start), ids.append(tokens.astype(np.int32))
                    held += len(tokens)
                    if held > 1 << 20:
                        yield _batch(docs, starts, ids)
                        docs, starts, ids, held = [], [], [], 0
                yield _batch(docs, starts, ids)

    return (files.one_file_each(listed.select("file", "first_token"))
            .mapInArrow(read, "doc_id long, start long, ids array<int>"))


def _batch(docs: list, starts: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    values = np.concatenate(ids) if ids else np.empty(0, np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["doc_id", "start", "ids"])


def checksums(tokens: DataFrame) -> DataFrame:
    """Per document the number of its ids and their CRC-32 as little-endian 32-bit numbers."""
    def read(batches):
        for batch in batches:
            ids = batch.column(2)
            values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed tokens and list, from the files, where each one lies."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return checksums(read_tokens(write_tokens(docs, run_dir(spark, "tokens"), tokenizer)))
