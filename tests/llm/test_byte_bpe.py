import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointwatch.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


@settings(deadline=None, max_examples=200)
@given(st.text(st.sampled_from("ab'st \n\té1! \x1c語"), max_size=300))
def test_stitched_pieces_encode_as_the_whole_text(text):
    encoder = byte_bpe._encoder(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)))
    got = byte_bpe.encode_text(encoder, text, chunk=20, overlap=8)
    assert got.tolist() == encoder.encode_ordinary(text)


def test_long_text_is_cut_where_chunks_agree(ranks):
    text = "some words, then more of them. " * 2000
    assert len(byte_bpe.piece_starts(text, 1000, 100)) > 50
    assert byte_bpe.piece_starts("x" * 5000, 1000, 100) == [0]  # one word has no place to cut


def test_round_trip_with_odd_rows(spark, ranks):
    texts = [None, "", "plain", "plain", "é \U0001f600\n\n  end ", "word " * 30000]
    rows = [(None if i == 2 else i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded) for r in out) == sorted((t or "").encode() for t in texts)
    digests = byte_bpe.token_digests(docs, ranks).collect()
    assert {r.decoded_sha256 for r in digests} == {hashlib.sha256((t or "").encode()).hexdigest() for t in texts}
    assert byte_bpe.token_digests(docs.limit(0), ranks).count() == 0


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.text(st.sampled_from("a1! \n"), max_size=4), st.sampled_from([0, 999, 1000, 1001, 1500]), st.sampled_from(" \n\xa0\t")), max_size=4))
def test_long_blank_runs_encode_as_the_whole_text(parts):
    encoder = byte_bpe._encoder(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)))
    text = "".join(t + c * n for t, n, c in parts)
    assert byte_bpe.encode_text(encoder, text).tolist() == encoder.encode_ordinary(text)


def test_a_million_equal_characters(ranks):
    encoder = byte_bpe._encoder(ranks)
    for text in (" " * 1_000_000, "x" + "\n " * 500_000 + "y", "x" * 1_000_000, "#" * 1_000_000, "é" * 1_000_000):
        ids = byte_bpe.encode_text(encoder, text)
        assert b"".join(byte_bpe._token_bytes(ranks)[i] for i in ids.tolist()) == text.encode()


def test_digests_are_those_of_the_plain_ids(spark, ranks):
    texts = ["It's 10 o'clock.\n\n Time!", "", "naïve  words\t", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoder = byte_bpe._encoder(ranks)
    for r in byte_bpe.token_digests(docs, ranks).collect():
        ids = encoder.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
