"""Encodes texts into pieces of a SentencePiece vocabulary and decodes them, with a unigram model.

Of all ways to cut a text into pieces, the Viterbi search finds the one with the largest sum of
log probabilities; a double-array trie lists the pieces that begin at each place. A character
without a piece becomes its UTF-8 bytes. Spaces are written as a marker, which decoding turns
back, so that decoding gives exactly the text that was encoded.
"""

from __future__ import annotations

import math
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARKER = "▁"
UNKNOWN_PENALTY = 10.0  # a character without a piece is this much less likely than the rarest piece, as a logarithm
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64  # longer words are cut anew each time
#: A marker that the text itself has, or spaces with the word after them; no piece crosses their ends.
_WORDS = re.compile(f"{MARKER}| *[^ {MARKER}]+| +")


class Trie:
    """A double-array trie: the child of state s by byte b is base[s] + b, if its check is s.
    value holds the number of the key that ends in a state, or -1."""

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, key in enumerate(keys):
            node = 0
            for b in key:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][b]
            ends[node] = number

        self.base, self.check, self.value = [0], [-2], [ends[0]]
        at = [0] * len(children)  # each node's state; parents come before their children
        reached: dict[int, int] = {}  # by number of children: where the last node found room
        for node, below in enumerate(children):
            if not below:
                continue
            start = reached.get(len(below), 1)
            while True:
                if start + 512 > len(self.check):
                    for cells, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                        cells.extend([empty] * max(1024, len(cells)))
                if all(self.check[start + b] == -1 for b in below):
                    break
                start += 1
            reached[len(below)] = start
            self.base[at[node]] = start
            for b, child in below.items():
                self.check[start + b], self.value[start + b], at[child] = at[node], ends[child], start + b


class Pieces(dict):
    """A vocabulary with log probabilities, and the ids of each word that was cut before."""

    def __init__(self, model: bytes):
        """model is the content of a SentencePiece model file. The scores of a unigram model are log
        probabilities. Those of a merge-based model are ranks r, which get the probabilities of
        Zipf's law, in proportion to 1 / (r + 1)."""
        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        ranked = spec.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.UNIGRAM
        total = math.log(math.log(len(spec.pieces) + 1) + 0.5772)
        self.prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        self.written, self.ids, self.scores, keys = [], [], [], []
        self.bytes: dict[int, int] = {}
        self.unknown = 0
        for i, p in enumerate(spec.pieces):
            written = b""
            if p.type in (kind.NORMAL, kind.USER_DEFINED):
                keys.append(p.piece.encode())
                self.ids.append(i)
                self.scores.append(-math.log(1 - p.score) - total if ranked else p.score)
                written = p.piece.replace(MARKER, " ").encode()
            elif p.type == kind.BYTE:
                written = bytes([int(p.piece[3:5], 16)])
                self.bytes[written[0]] = i
            elif p.type == kind.UNKNOWN:
                self.unknown, written = i, "\N{REPLACEMENT CHARACTER}".encode()
            self.written.append(written)
        self.trie = Trie(keys)
        self.unknown_score = min(self.scores, default=0.0) - UNKNOWN_PENALTY

    def _fallback(self, char: bytes) -> list[int]:
        return [self.bytes[b] for b in char] if len(self.bytes) == 256 else [self.unknown]

    def cut(self, word: bytes) -> list[int]:
        """The ids of the likeliest pieces of a word whose spaces are markers."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        n = len(word)
        best, start, piece = [-math.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0], i = 0.0, 0
        while i < n:
            lead, score = word[i], best[i]
            after = i + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            state, j, alone = 0, i, False
            while j < n:
                below = base[state] + word[j]
                if check[below] != state:
                    break
                state, j = below, j + 1
                if value[state] >= 0:
                    alone = alone or j == after
                    if score + scores[value[state]] > best[j]:
                        best[j], start[j], piece[j] = score + scores[value[state]], i, value[state]
            if not alone and score + self.unknown_score > best[after]:
                best[after], start[after], piece[after] = score + self.unknown_score, i, -1
            i = after
        found: list[int] = []
        while n:
            found += [self.ids[piece[n]]] if piece[n] >= 0 else self._fallback(word[start[n]:n])[::-1]
            n = start[n]
        return found[::-1]

    def __missing__(self, word: str) -> array:
        ids = array("i", self._fallback(word.encode()) if word == MARKER else self.cut(word.replace(" ", MARKER).encode()))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> array:
        """The ids of a text; none for null and for an empty text."""
        ids = array("i")
        if text:
            for word in _WORDS.findall(self.prefix + text):
                ids += self[word]
        return ids

    def decode(self, ids) -> str:
        """The text of some ids. Control pieces have no text; bytes that aren't UTF-8 are replaced."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")[len(self.prefix):]

    def __reduce__(self):  # words that were cut before stay in their process
        return _restored, (self.__dict__,)


def _restored(state: dict) -> Pieces:
    pieces = Pieces.__new__(Pieces)
    pieces.__dict__.update(state)
    return pieces


def load_pieces(path: str) -> Pieces:
    """The vocabulary of a SentencePiece model file on this machine."""
    with open(path, "rb") as f:
        return Pieces(f.read())


def _id_lists(pieces: Pieces, texts: pa.Array) -> pa.ListArray:
    ids, ends = array("i"), [0]
    for text in texts.to_pylist():
        ids += pieces.encode(text)
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def _texts(pieces: Pieces, tokens: pa.ListArray) -> pa.Array:
    return pa.array([pieces.decode(ids.values.to_numpy() if ids.is_valid else ()) for ids in tokens], pa.string())


def encode_texts(docs: DataFrame, pieces: Pieces, text_col: str = "text", into: str = "tokens") -> DataFrame:
    """The rows with the ids of each whole text. Null and empty texts have no ids; other columns
    pass through, and a column named like the result is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # its size is that of the vocabulary

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(shared.value, texts)

    return docs.withColumn(into, encode(F.col(text_col).cast("string")))


def decode_tokens(docs: DataFrame, pieces: Pieces, tokens_col: str = "tokens", into: str = "text") -> DataFrame:
    """The rows with the text of each list of ids; null and empty lists give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        return _texts(shared.value, tokens)

    return docs.withColumn(into, decode(F.col(tokens_col)))


def round_trips(docs: DataFrame, pieces: Pieces, text_col: str = "text") -> DataFrame:
    """The rows with the ids of each whole text (tokens) and the text that they give back (decoded),
    made in one step so that no text is encoded twice."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("struct<tokens:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        tokens = _id_lists(shared.value, texts)
        return pa.StructArray.from_arrays([tokens, _texts(shared.value, tokens)], ["tokens", "decoded"])

    return docs.withColumn("tokens", both(F.col(text_col).cast("string"))).select(
        *(c for c in docs.columns if c not in ("tokens", "decoded")), "tokens.*")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as ids of the vocabulary, and whether decoding them gave its text back."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return round_trips(docs, pieces).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                                            (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
