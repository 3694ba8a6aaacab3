import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimwise.llm import token_files as tf
from claimwise.session import run_dir


@pytest.mark.parametrize("bits", (1, 7, 8, 16, 17, 32))
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    assert (tf.unpack(tf.pack(ids, bits), bits, len(ids)) == ids).all()
    assert len(tf.pack(ids, bits)) == -(-1001 * bits // 8)


def test_files_hold_the_tokenizers_ids_in_order(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    added = spark.createDataFrame([(20, "one <|endoftext|> two<|endoftext|>"), (21, "<|endoftext")], "doc_id long, text string")
    odd_docs = odd_docs.select("doc_id", "text").union(added)
    listed = tf.write_tokens(odd_docs, run_dir(spark, "tokens"), path)
    got = sorted(tf.read_tokens(listed).collect(), key=lambda r: r.start)
    rows = sorted(odd_docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for r, d in zip(got, rows, strict=True):
        assert (r.doc_id, r.start) == (d.doc_id, start)
        assert r.ids == tokenizer.encode(d.text or "", add_special_tokens=False).ids + [0]
        start += len(r.ids)
    assert tf.read_tokens(tf.write_tokens(odd_docs.limit(0), run_dir(spark, "tokens"), path)).count() == 0


def test_random_access(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for row in tf.write_tokens(odd_docs, run_dir(spark, "tokens"), path).collect():
        file = tf.TokenFile(row.file)
        everything = file.tokens(0, file.n_tokens)
        for a, b in ((0, 1), (5, 5), (file.n_tokens // 2, file.n_tokens), (file.n_tokens // 3, file.n_tokens // 2)):
            assert (file.tokens(a, b) == everything[a:b]).all()
