"""Remove lines that many documents share, with levelled sorted runs of line hashes.

Documents come in batches.  Every batch reduces its lines to a sorted run: the hash of a
line, in how many documents it was found and the largest of them.  Before a batch adds its
run, it is anti-joined with the runs of earlier batches: a line that they already found in
`MIN_DOCS` documents, one of them larger than any of this batch, is settled and is not
stored again.  Batches are taken from the largest doc_id down, so common lines settle
early.  When `FANOUT` runs of one level have gathered they are merged into one of the next,
so a batch meets few runs, and each line is rewritten once a level.

A line is compared by its key: blanks at both ends are cut and A-Z is lower-cased.  A key
of `MIN_LENGTH` characters or more in `MIN_DOCS` documents or more loses all its lines, but
for those of the largest doc_id that has it.

Null and empty texts are one empty line.  Rows that repeat a doc_id count as documents of
their own and keep or lose their lines together.  Rows without a doc_id come before all
others.  Other columns pass through; an existing column with an output's name is replaced.
"""

from __future__ import annotations

import hashlib
import string
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from pointwatch.llm.tables import read_table
from pointwatch.session import job_dir, materialize

MIN_LENGTH = 40
MIN_DOCS = 5
FANOUT = 3
BATCHES = 4
# A line in more than one of so many (document, line) pairs is common; there can't be more such lines.
COMMON = 10_000
BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and `line`, the hash of a key, once for each long line that a document holds."""
    trimmed = F.transform(_lines(text), lambda x: F.btrim(x, F.lit(BLANKS)))
    long = F.filter(trimmed, lambda x: F.length(x) >= MIN_LENGTH)
    hashed = F.transform(long, lambda x: F.md5(F.translate(x, string.ascii_uppercase, string.ascii_lowercase)))
    return docs.select("doc_id", F.explode(F.array_distinct(hashed)).alias("line"))


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))


class LineRuns:
    """The runs of all batches so far, as sorted Parquet tables in a shared folder.

    A run is named by the first and the last batch in it.  Runs that a merged one covers
    are no longer read; they are left in place, so a job that still reads them can finish.
    A run that a crash left unfinished is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def live(self) -> list[tuple[int, int, str]]:
        """(first batch, last batch, path) of the runs to read, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.globStatus(path(f"{self.folder}/run-*/_SUCCESS")) or []:
            name = status.getPath().getParent().getName()
            first, last = map(int, name.split("-")[1:3])
            found.append((first, last, f"{self.folder}/{name}"))
        runs: list[tuple[int, int, str]] = []
        for run in sorted(found, key=lambda r: (r[0], -r[1], r[2])):
            if not runs or run[0] > runs[-1][1]:
                runs.append(run)
        return runs

    def merged(self) -> DataFrame | None:
        """line, docs, keeper over all runs; None before the first batch."""
        paths = [path for _, _, path in self.live()]
        return _merge(self._read(paths)) if paths else None

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("line string, docs long, keeper long").parquet(*paths)

    def _write(self, run: DataFrame, first: int, last: int) -> None:
        """Every file of a run is sorted, and a line is in one of them only."""
        run.sortWithinPartitions("line").write.parquet(f"{self.folder}/run-{first}-{last}-{uuid.uuid4().hex}")

    def add(self, keys: DataFrame) -> None:
        """Add one batch of `line_keys`, without the lines that earlier batches settled."""
        run = keys.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        known = self.merged()
        if known is not None:
            settled = known.where(F.col("docs") >= MIN_DOCS).select("line", F.col("keeper").alias("_known"))
            larger = F.col("_known") >= F.coalesce("keeper", "_known")
            run = run.join(settled, (run["line"] == settled["line"]) & larger, "left_anti")
        runs = self.live()
        number = runs[-1][1] + 1 if runs else 0
        self._write(run, number, number)
        self._compact()

    def _compact(self) -> None:
        """Merge the newest `FANOUT` runs while they are of one level, that is of one length."""
        while True:
            newest = self.live()[-FANOUT:]
            if len(newest) < FANOUT or len({last - first for first, last, _ in newest}) > 1:
                return
            run = _merge(self._read([path for _, _, path in newest]))
            self._write(run, newest[0][0], newest[-1][1])

    def repeated(self) -> DataFrame:
        """line, docs, keeper of the lines in `MIN_DOCS` documents or more."""
        return self.merged().where(F.col("docs") >= MIN_DOCS)


def _batches(keys: DataFrame) -> list[DataFrame]:
    """`keys` in parts of about equal size by doc_id, the largest first, null ids last."""
    cuts = keys.approxQuantile("doc_id", [k / BATCHES for k in range(1, BATCHES)], 0.01)
    edges = sorted({int(c) for c in cuts}, reverse=True)
    doc = F.col("doc_id")
    above = [doc >= edge for edge in edges]
    parts = [a & (doc < edge) for a, edge in zip(above[1:], edges)]
    rest = doc.isNull() | (doc < edges[-1]) if edges else F.lit(True)
    return [keys.where(c) for c in [*above[:1], *parts, rest]]


@F.arrow_udf(StructType().add("kept", StringType()).add("n_dropped", LongType()))
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose hash is listed; null texts stay null."""
    out = []
    for text, hashes in zip(texts, dropped):
        if not text.is_valid:
            out.append(None)
            continue
        gone, lines = set(hashes.as_py()), text.as_py().encode().split(b"\n")
        # Bytes are lower-cased and stripped by ASCII rules only, as the keys are.
        kept = [x for x in lines if hashlib.md5(x.strip(BLANKS.encode()).lower()).hexdigest() not in gone]
        out.append({"kept": b"\n".join(kept).decode(), "n_dropped": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("kept", pa.string()), ("n_dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, folder: str) -> DataFrame:
    """`docs` (doc_id, text, ...) with `kept_text`, `n_lines` before and `n_dropped`.

    `folder` is a new shared folder for the line hashes and their runs.
    """
    keys = materialize(line_keys(docs), f"{folder}/keys")
    runs = LineRuns(docs.sparkSession, f"{folder}/runs")
    for batch in _batches(keys):
        runs.add(batch)
    repeated = materialize(runs.repeated(), f"{folder}/repeated")
    # The few lines that may be in a large share of all documents are broadcast, so that no
    # task gets all their rows; the others are shuffled.
    is_common = F.col("docs") * COMMON > keys.count()
    common, rare = repeated.where(is_common), repeated.where(~is_common)
    others = keys.join(F.broadcast(common.select("line")), "line", "left_anti")
    hits = keys.join(F.broadcast(common), "line").unionByName(others.join(rare, "line"))
    lost = hits.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set("line").alias("_lost")
    )
    cut = docs.join(lost, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumn(
        "_cut", _without(F.when(F.col("_lost").isNotNull(), F.col("text")), "_lost")
    )
    others = [c for c in docs.columns if c not in ("kept_text", "n_lines", "n_dropped")]
    return cut.select(
        *others,
        F.coalesce("_cut.kept", "text", F.lit("")).alias("kept_text"),
        F.size(_lines("text")).cast("long").alias("n_lines"),
        F.coalesce("_cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with what it loses to lines that many documents share."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, job_dir(spark, "line_runs")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


# The same result by counting all lines at once.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, line, row_number() OVER (PARTITION BY doc_id ORDER BY place) AS place,
         translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
               generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place FROM documents)),
repeated AS (
  SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT l.doc_id, count(*) AS n_lines, count(*) FILTER (r.keeper <> l.doc_id) AS n_dropped,
       sha256(coalesce(string_agg(l.line, chr(10) ORDER BY l.place)
                       FILTER (r.keeper IS NULL OR r.keeper = l.doc_id), '')) AS kept_sha256
FROM lines l LEFT JOIN repeated r ON r.key = l.key
GROUP BY l.doc_id"""
