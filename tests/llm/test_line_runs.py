"""Removal of lines that many documents share, against a plain count over all lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from pointwatch.llm import line_runs
from tests.support import compare_frames, duckdb_result, sf_dir


def key(line: str) -> str:
    plain = re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), plain)


def by_counting(docs: dict) -> dict:
    """doc_id to (kept text, lines, dropped) from one count over all lines."""
    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        out[doc] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


def made_up_documents() -> dict:
    """Lines of 38 to 41 characters with blanks, capitals and letters outside ASCII, made up for the test."""
    pick = random.Random(5)
    lines = [f"{c}{i:02d} " + "Zeile Éa" * 4 + "x" * n for i, c in enumerate("aBÉß") for n in (2, 3, 4, 5)]
    docs = {}
    for doc in range(60):
        chosen = [pick.choice(lines) for _ in range(pick.randrange(6))]
        docs[doc * 7] = "\n".join(pick.choice(["", " ", "\t", " "]) + x.upper()[:3] + x[3:] + pick.choice(["", "\r", " "]) for x in chosen)
    docs |= {1: None, 2: "", 3: "\n\n", 4: "\n".join(lines * 3000), 5: " " * 100_000}
    return docs


def test_matches_a_plain_count(spark, tmp_path):
    docs = made_up_documents()
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumns(
        {"docs": F.lit(1), "line": F.lit("x"), "n_lines": F.lit("old")}
    )
    got = line_runs.drop_repeated_lines(rows.repartition(7), str(tmp_path / "runs"))
    assert got.columns == ["doc_id", "text", "docs", "line", "kept_text", "n_lines", "n_dropped"]
    found = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in got.collect()}
    want = by_counting(docs)
    assert found == want and sum(n for _, _, n in want.values()) > 50


def test_runs_do_not_depend_on_batches(spark, tmp_path):
    """The settled lines are the same in one batch, in many, in any order and after reopening."""
    pick = random.Random(3)
    pairs = [(doc, f"line{pick.randrange(40) ** 2 // 40}") for doc in range(120)]
    keys = spark.createDataFrame(pairs, "doc_id long, line string").cache()

    def settled(parts, folder):
        for part in parts:
            runs = line_runs.LineRuns(spark, str(tmp_path / folder))
            runs.add(keys.where(F.col("doc_id").between(*part)))
        return runs, {(r.line, r.keeper) for r in runs.repeated().collect()}

    _, want = settled([(0, 200)], "one")
    parts = [(k, k + 11) for k in range(0, 120, 12)]
    for folder, order in [("rising", parts), ("falling", parts[::-1]), ("mixed", pick.sample(parts, len(parts)))]:
        runs, got = settled(order, folder)
        assert got == want
        # Ten batches: nine were merged into one run over two levels, and one is left.
        assert [(first, last) for first, last, _ in runs.live()] == [(0, 8), (9, 9)]
    known = sum(1 for _ in spark.read.parquet(runs.live()[-1][2]).collect())
    assert known <= 12


def test_empty_table_and_missing_ids(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_runs.drop_repeated_lines(empty, str(tmp_path / "empty")).count() == 0
    line = "a line that is long enough to count as a passage"
    rows = spark.createDataFrame([(None, line)] * 2 + [(1, line), (1, line), (2, line)], "doc_id long, text string")
    got = line_runs.drop_repeated_lines(rows, str(tmp_path / "odd")).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in got) == [(0, ""), (0, ""), (1, ""), (1, ""), (2, line)]


def test_matches_sql(spark):
    folder = sf_dir("0.01")
    got = line_runs.document_lines(spark, folder).toPandas()
    assert compare_frames(got, duckdb_result(line_runs.DOCUMENT_LINES_SQL, folder)) is None
