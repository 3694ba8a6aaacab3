"""Encodes texts with a byte-level BPE vocabulary and decodes them, merging by an index of pairs.

The words of many texts are laid end to end, each different one once. An index maps every pair
of neighbours that the vocabulary can merge to all places where it stands. The pair with the
lowest rank is merged at all its places, from left to right; only the neighbours of those places
form new pairs, which join the index. What is left when no pair is, are the words' tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GAP = -1  # stands between pieces of text that no merge crosses, and where a merge took a symbol away
CACHED_CHARS = 4_000_000  # the words a worker remembers together have no more characters than this, plus one batch
TEXTS_AT_ONCE = 512
#: How byte-level vocabularies cut text that is all ASCII; other text is cut by the tokenizers library, which takes longer.
_ASCII_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


def _byte_letters() -> list[str]:
    """The letter by which vocabularies write each byte: printable Latin-1 characters stand for
    themselves, all others for the characters from U+0100 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    ranks = accumulate((b not in shown for b in range(256)), initial=0)
    return [chr(b) if b in shown else chr(0x100 + rank) for b, rank in zip(range(256), ranks)]


class BytePairs:
    """A byte-level BPE vocabulary, from the content of a tokenizer file."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.spec = spec
        model, tokenizer = json.loads(spec), Tokenizer.from_str(spec)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._ids: dict[str, int] = model["model"]["vocab"]
        self._merges: list[tuple[int, int, int]] = []
        made: set[int] = {self._ids[c] for c in _byte_letters()}
        for merge in model["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, ab = self._ids[left], self._ids[right], self._ids[left + right]
            # Merging everywhere in ascending rank is right only if no merge makes a pair of lower rank.
            if a not in made or b not in made or ab in made:
                raise ValueError(f"merge {left!r} {right!r} is out of order")
            made.add(ab)
            self._merges.append((a, b, ab))
        pairs = np.array(self._merges, np.int64).reshape(-1, 3)
        self._rank = np.argsort(pairs[:, 0] << 32 | pairs[:, 1])
        self._pairs = (pairs[:, 0] << 32 | pairs[:, 1])[self._rank]

        of_letter = {c: bytes([b]) for b, c in enumerate(_byte_letters())}
        self._symbols = np.array([self._ids[c] for c in of_letter], np.int32)
        self._added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._written = [b""] * (1 + max([*self._ids.values(), *self._added.values()]))
        for token, i in self._ids.items():
            self._written[i] = b"".join(map(of_letter.__getitem__, token))
        for text, i in self._added.items():
            self._written[i] = text.encode()
        self._marks = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or r"(?!)")
        self._known: dict[str, bytes] = {}  # words without the space before them, to their ids
        self._n_known = 0
        self._odd_space, self._cut = re.compile(r" (?!\S)"), re.compile(r" (?=\S)")
        self._spaced = re.compile(r" [^\s][^ ]*").fullmatch

    def __reduce__(self):  # words seen before stay in their process
        return BytePairs, (self.spec,)

    def merge(self, symbols: np.ndarray) -> None:
        """Merge neighbours in place, by ascending rank; a symbol that is taken away becomes GAP.
        The last symbol is a GAP."""
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        after[-1] = before[0] = len(symbols) - 1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(left: np.ndarray) -> None:
            """Enter the pairs that begin at some places into the index."""
            pair = symbols[left].astype(np.int64) << 32 | symbols[after[left]]
            at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            found = np.flatnonzero(self._pairs[at] == pair)
            rank, left = self._rank[at[found]], left[found]
            order = np.argsort(rank, kind="stable")
            rank, left = rank[order], left[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
            for r, a, b in zip(rank[cuts].tolist(), cuts, cuts[1:] + [len(rank)]):
                if r not in places:
                    places[r] = []
                    heappush(active, r)
                places[r].append(left[a:b])

        if len(self._pairs):
            add(np.arange(len(symbols) - 1))
        while active:
            rank = heappop(active)
            a, b, ab = self._merges[rank]
            i = np.concatenate(places.pop(rank))
            if a == b:
                i.sort()
            j = after[i]
            fits = (symbols[i] == a) & (symbols[j] == b)  # else an earlier merge took one of the two
            i, j = i[fits], j[fits]
            if a == b and len(i):  # in a row of equal symbols, every other pair is free
                n = np.arange(len(i))
                first = np.maximum.accumulate(np.where(np.append(True, i[1:] != j[:-1]), n, 0))
                free = (n - first) % 2 == 0
                i, j = i[free], j[free]
            if len(i):
                k = after[j]
                symbols[i], symbols[j], after[i], before[k] = ab, GAP, k, i
                left = before[i]
                add(np.concatenate((left[symbols[left] != ab], i)))

    def _piece_ends(self, text: str) -> Iterable[int]:
        """Where the pieces of a text end that merges may not cross."""
        if text.isascii():
            return accumulate(map(len, _ASCII_PIECES.findall(text)))
        return (end for _, (_, end) in self._split(text))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers."""
        ends, at = [np.empty(0, np.int64)], 0
        # Words that begin with their only space are cut together, since a piece begins at that space.
        for kind, run in groupby(words, lambda w: w.isascii() if self._spaced(w) else None):
            for text in run if kind is None else ["".join(run)]:
                ends.append(at + np.fromiter(self._piece_ends(text), np.int64))
                at += len(text)
        data = np.frombuffer("".join(words).encode(), np.uint8)
        byte_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # of each character
        ends = byte_at[np.concatenate(ends)]
        symbols = np.insert(self._symbols[data], ends, GAP)
        if len(symbols):
            self.merge(symbols)
        word_ends = byte_at[np.fromiter(accumulate(map(len, words), initial=0), np.int64)]
        word_ends += np.searchsorted(ends, word_ends, "right")  # the gaps before them
        kept = symbols != GAP
        ids, cuts = symbols[kept].tobytes(), np.append(0, np.cumsum(kept))[word_ends] * 4
        return [ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers. The vocabulary's added tokens have their own
        ids wherever a text spells them."""
        found: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            # A space that a visible character follows always begins a word, so texts can be cut there.
            runs = [(self._marks.split(t), self._marks.findall(t)) for t in texts[at:at + TEXTS_AT_ONCE]]
            parts = [[self._cut.split(r) if self._odd_space.search(r) else r.split(" ") for r in run] for run, _ in runs]
            if self._n_known > CACHED_CHARS:
                self._known.clear()
                self._n_known = 0
            firsts = list({p[0] for run in parts for p in run})
            new = sorted({w for run in parts for p in run for w in p[1:]}.difference(self._known), key=str.isascii)
            ids = self.encode_words(firsts + [" " + w for w in new])
            first = dict(zip(firsts, ids))
            self._known.update(zip(new, ids[len(firsts):]))
            self._n_known += sum(map(len, new))
            for run, (_, marks) in zip(parts, runs):
                out: list[bytes] = []
                for i, p in enumerate(run):
                    if i:
                        out.append(self._added[marks[i - 1]].to_bytes(4, "little"))
                    out.append(first[p[0]])
                    out += map(self._known.__getitem__, p[1:])
                found.append(b"".join(out))
        return found

    def decode(self, ids) -> str:
        """The text of some ids of the vocabulary; bytes that aren't UTF-8 are replaced."""
        return b"".join(map(self._written.__getitem__, ids)).decode("utf-8", "replace")


def load_byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a tokenizer file on this machine."""
    with open(path, encoding="utf-8") as f:
        return BytePairs(f.read())


def encode_texts(docs: DataFrame, vocabulary: BytePairs, text_col: str = "text", into: str = "tokens") -> DataFrame:
    """The rows with the ids of each whole text. Null and empty texts have no ids; other columns
    pass through, and a column named like the result is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # its size is that of the vocabulary

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = shared.value.encode([t or "" for t in texts.to_pylist()])
        ends = array("i", accumulate((len(x) // 4 for x in ids), initial=0))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.withColumn(into, encode(F.col(text_col).cast("string")))


def decode_tokens(docs: DataFrame, vocabulary: BytePairs, tokens_col: str = "tokens", into: str = "text") -> DataFrame:
    """The rows with the text of each list of ids; null and empty lists give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(ids or ()) for ids in tokens.to_pylist()], pa.string())

    return docs.withColumn(into, decode(F.col(tokens_col)))


def token_digests(tokens: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Per row of (doc_id, tokens): the number of ids, and SHA-256 digests of the ids as
    little-endian 32-bit numbers and of their decoded text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches):
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            ids = [values[a:b] for a, b in zip(ends, ends[1:])]
            texts = [shared.value.decode(x.tolist()).encode() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of ids and text."""
    vocabulary = load_byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return token_digests(encode_texts(docs, vocabulary).select("doc_id", "tokens"), vocabulary)
