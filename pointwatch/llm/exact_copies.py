"""Exact duplicate texts, found by two passes over a Bloom filter.

Pass one hashes every text to `PROBES` cells of a filter and notes the cells that two
or more rows hit.  Pass two tests every row against those cells.  A row with a cell of
its own cannot have a copy and passes straight through.  Only the others are shuffled
and compared by the SHA-256 of their text, so a false positive costs a little work and
never a wrong result.

The filter takes about `CELLS_PER_ROW` bits a row and `MAX_CELLS` bits at most, which
bounds what is broadcast (32 MB).  Beyond that many rows it lets more unique rows
through to the comparison; the results stay the same.

Null texts count as empty.  The row with the largest doc_id of a group stays; null ids
come last.  Rows that repeat both id and text are one document: `mark_copies` gives
them the same verdict, `drop_copies` leaves one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.llm.tables import read_table

PROBES = 2
CELLS_PER_ROW = 16
MAX_CELLS = 1 << 28

_HASH, _REPEAT = "_text_sha256", "_maybe_repeated"


def _cell(probe: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(F.col(_HASH), F.lit(probe)), F.lit(cells // PROBES)) + F.lit(probe * (cells // PROBES))


def _bit(bitmap: Column, cell: Column) -> Column:
    """Whether the cell's bit is set in the bitmap of its bucket; false without a bitmap."""
    at = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("getbit", byte, (at % 8).cast("int")) == 1, F.lit(False))


def with_possible_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with each text's SHA-256 and whether the filter saw its cells twice."""
    hashed = docs.withColumn(_HASH, F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    cells = 1 << 16
    rows = docs.count()
    while cells < min(rows * CELLS_PER_ROW, MAX_CELLS):
        cells *= 2
    repeated = (
        hashed.select(F.explode(F.array(*(_cell(k, cells) for k in range(PROBES)))).alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
    )
    filter_ = repeated.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")
    )
    out, seen = hashed, []
    for k in range(PROBES):
        side = filter_.select(F.col("bucket").alias(f"_bucket{k}"), F.col("bitmap").alias(f"_bitmap{k}"))
        # The filter has MAX_CELLS bits at most, so it may always be broadcast.
        out = out.join(F.broadcast(side), F.bitmap_bucket_number(_cell(k, cells)) == F.col(f"_bucket{k}"), "left")
        seen.append(_bit(F.col(f"_bitmap{k}"), _cell(k, cells)))
    return out.select(*(out[c] for c in hashed.columns), reduce(lambda a, b: a & b, seen).alias(_REPEAT))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Per row of documents: the id that stays for its text, the group's size and whether it is kept."""
    rows = with_possible_repeats(docs.select("doc_id", "text")).drop("text")
    unique = rows.where(~F.col(_REPEAT)).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col(_HASH).alias("text_sha256"),
    )
    maybe = rows.where(_REPEAT).select("doc_id", F.col(_HASH).alias("text_sha256"))
    groups = maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    compared = maybe.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return unique.unionByName(compared)


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row for each distinct text, with all columns of `docs`: the one with the largest doc_id."""
    rows = with_possible_repeats(docs)
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    kept = rows.where(_REPEAT).groupBy(_HASH).agg(F.max_by(whole, F.struct("doc_id")).alias("row"))
    return rows.where(~F.col(_REPEAT)).select(*docs.columns).unionByName(kept.select("row.*"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(read_table(spark, sf_dir, "documents"))


# The same result without the filter.
DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
