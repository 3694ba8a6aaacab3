import itertools
import math

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as pb

from claimwise.llm.pieces import Pieces, decode_tokens, encode_texts, round_trips

SCORES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "aba": -4.1, "ba": -3.3, "▁ab": -4.0, "é": -5.0, "▁▁": -4.0}


@pytest.fixture(scope="module")
def model() -> bytes:
    """A small unigram vocabulary, made up for the test."""
    m = pb.ModelProto()
    m.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    m.trainer_spec.byte_fallback = True
    m.normalizer_spec.name, m.normalizer_spec.remove_extra_whitespaces = "identity", False
    m.pieces.add(piece="<unk>", type=pb.ModelProto.SentencePiece.UNKNOWN)
    for b in range(256):
        m.pieces.add(piece=f"<0x{b:02X}>", type=pb.ModelProto.SentencePiece.BYTE)
    for piece, score in SCORES.items():
        m.pieces.add(piece=piece, score=score)
    return m.SerializeToString()


def test_finds_the_likeliest_cut(model):
    pieces = Pieces(model)
    score = dict(zip(pieces.ids, pieces.scores))

    def best(word):
        return max((sum(SCORES[p] for p in (word[i:j] for i, j in zip((0, *cuts), (*cuts, len(word)))))
                    for n in range(len(word)) for cuts in itertools.combinations(range(1, len(word)), n)
                    if all(word[i:j] in SCORES for i, j in zip((0, *cuts), (*cuts, len(word))))), default=-math.inf)

    for n in range(1, 7):
        for letters in itertools.product("ab", repeat=n):
            text = "".join(letters)
            assert sum(score[i] for i in pieces.encode(text)) == pytest.approx(best("▁" + text))


def test_agrees_with_the_library(model):
    pieces, library = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ("abba ab a", "é x  ab", "☃", "ab\nab"):
        assert list(pieces.encode(text)) == library.encode(text)


def test_round_trip_of_odd_rows(spark, odd_docs, model):
    pieces = Pieces(model)
    got = decode_tokens(encode_texts(odd_docs, pieces), pieces, into="back").collect()
    assert len(got) == odd_docs.count() and all(r.back == (r.text or "") for r in got)
    assert all(r.tokens == [] for r in got if not r.text)
    assert sorted(round_trips(odd_docs, pieces).select("tokens", "decoded").collect()) == sorted((r.tokens, r.back) for r in got)
    assert encode_texts(odd_docs.limit(0), pieces).count() == 0
