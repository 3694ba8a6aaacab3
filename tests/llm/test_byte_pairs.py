import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimwise.llm import byte_pairs as bp

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return bp.load_byte_pairs(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def ids_of(vocabulary, texts):
    return [np.frombuffer(x, np.uint32).tolist() for x in vocabulary.encode(texts)]


ODD = ["", " ", "  ", " a", "a ", "aaaaaaaaaaa aaaa", "a\n\n  b\t c", "it's they'll 's", "12 345 6", "x y 　z", "\x1c \x1f a",
       "é ☃ 😀 ✊🏿 中文字", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "\x00\x7f\x85  x",
       "the theatre of the thesis " * 50, "ababab" * 300]


def test_ids_are_the_librarys(vocabulary, library):
    assert ids_of(vocabulary, ODD) == [library.encode(t, add_special_tokens=False).ids for t in ODD]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\ttheaioén's1<|>"), st.characters(exclude_categories=["Cs"])), max_size=60), max_size=5))
def test_any_text_agrees_with_the_library(vocabulary, library, texts):
    ids = ids_of(vocabulary, texts)
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [vocabulary.decode(x) for x in ids] == [library.decode(x, skip_special_tokens=False) for x in ids] == texts


def test_decodes_any_ids_like_the_library(vocabulary, library):
    ids = np.random.default_rng(5).integers(0, 50257, 3000).tolist()
    assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_refuses_merges_out_of_order():
    letters = {c: i for i, c in enumerate(bp._byte_letters())}
    spec = Tokenizer.from_file(PATH).to_str()
    import json
    model = json.loads(spec)
    model["model"].update(vocab=letters | {"ab": 256, "abc": 257}, merges=[["ab", "c"], ["a", "b"]])
    model["added_tokens"] = []
    with pytest.raises(ValueError, match="out of order"):
        bp.BytePairs(json.dumps(model))


def test_odd_rows(spark, odd_docs, vocabulary, library):
    encoded = bp.encode_texts(odd_docs, vocabulary)
    back = bp.decode_tokens(encoded, vocabulary, into="back").collect()
    assert len(back) == odd_docs.count()
    for r in back:
        assert r.tokens == library.encode(r.text or "", add_special_tokens=False).ids and r.back == (r.text or "")
    digests = bp.token_digests(encoded.select("doc_id", "tokens"), vocabulary).collect()
    expected = [(r.doc_id, len(r.tokens), hashlib.sha256(np.array(r.tokens, "<u4").tobytes()).hexdigest(),
                 hashlib.sha256((r.text or "").encode()).hexdigest()) for r in back]
    assert sorted(map(tuple, digests), key=str) == sorted(expected, key=str)
    assert bp.encode_texts(odd_docs.limit(0), vocabulary).count() == 0
