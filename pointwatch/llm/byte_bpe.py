"""Byte-level BPE: whole texts to token ids and back.

Texts are encoded in Arrow batches.  A text longer than one chunk is pre-tokenised
as overlapping chunks, each from its own first character.  Neighbouring chunks are
stitched at the first boundary that both found inside their overlap: from there on
their pre-tokens agree, because the split pattern looks only ahead.  The pieces
between the stitches are encoded one by one, which bounds memory for texts of any
length and gives the ids of the whole text.  Very long runs of white space are cut out
first: the pattern would look ahead from each of their characters.  Decoding joins the raw bytes of the ids.

Null texts encode to no tokens and decode to empty bytes.  Rows are independent, so
repeated rows repeat their result and every other column passes through; an existing
column with an output's name is replaced.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.llm.tables import read_table

# Split pattern of the public byte-level BPE vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The characters that the pattern's `\s` stands for, in runs longer than `LONG_BLANK`.
LONG_BLANK = 1_000
_BLANK_RUN = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK
)
CHUNK = 1 << 16
OVERLAP = 1 << 10


def read_ranks(path: str) -> bytes:
    """The rank file's content; workers get it from the driver, not from their own disk."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(content).items()}


def _boundaries(text: str, start: int, end: int) -> set[int]:
    """Ends of the pre-tokens found from `start`, without one that `end` may have cut."""
    found = {m.end() for m in regex.finditer(SPLIT, text, pos=start, endpos=end)}
    return found if end == len(text) else found - {end}


def piece_starts(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Where to cut a text so that its pieces encode, one by one, as the whole does."""
    n = len(text)
    starts = range(0, n, chunk) if n > chunk + overlap else range(1)
    seen = [_boundaries(text, s, min(n, s + chunk + overlap)) for s in starts] if len(starts) > 1 else [set()]
    cuts, true = [0], seen[0]
    for s, own in zip(starts[1:], seen[1:]):
        # A cut needs a word before it and a blank after it: no pre-token spans that.
        shared = [p for p in true & own if p > s and text[p - 1].isalnum() and text[p : p + 1] in (" ", "\n")]
        if shared:
            cuts.append(min(shared))
            true = own
        else:
            last = max((p for p in true if p > cuts[-1]), default=cuts[-1])
            true = _boundaries(text, last, min(n, s + chunk + overlap))
    return cuts


def encode_text(encoder: tiktoken.Encoding, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    parts, at = [], 0
    for blank in _BLANK_RUN.finditer(text):
        # The last blank before a word is split off on its own or belongs to the word.
        end = blank.end() if blank.end() == len(text) else blank.end() - 1
        parts += _encode_pieces(encoder, text[at : blank.start()], chunk, overlap)
        parts.append(np.array(encoder._encode_single_piece(text[blank.start() : end]), np.int32))
        at = end
    parts += _encode_pieces(encoder, text[at:], chunk, overlap)
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _encode_pieces(encoder: tiktoken.Encoding, text: str, chunk: int, overlap: int) -> list[np.ndarray]:
    cuts = [*piece_starts(text, chunk, overlap), len(text)]
    return [np.array(encoder.encode_ordinary(text[a:b]), np.int32) for a, b in zip(cuts, cuts[1:])]


def encode(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each whole text in an array column."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for batch in batches:
            rows = [encode_text(encoder, x.as_py() or "") for x in batch]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]))

    return docs.withColumn(into, ids(F.col(text)))


def decode(tokens: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """`tokens` with the raw bytes that each row's ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _token_bytes(ranks)
        for batch in batches:
            yield pa.array([b"".join(map(table.__getitem__, x.as_py() or ())) for x in batch], pa.binary())

    return tokens.withColumn(into, raw(F.col(ids)))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: token count, a digest of its ids and a digest of the decoded bytes."""
    tokens = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, sf_dir, "documents"), read_ranks(f"{folder}/{RANKS_FILE}"))
