from pointwatch.llm import exact_copies
from tests.support import compare_frames, duckdb_result, sf_dir


def test_documents_match_sql(spark):
    folder = sf_dir("0.01")
    got = exact_copies.document_copies(spark, folder).toPandas()
    assert compare_frames(got, duckdb_result(exact_copies.DOCUMENT_COPIES_SQL, folder, ["documents"])) is None


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "x", None), (5, "x", "c"), (5, "x", "c"), (None, "x", "d"), (None, "y", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    marks = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(docs).collect()}
    assert marks == {(1, 2, 2, False), (2, 2, 2, True), (3, 5, 4, False), (5, 5, 4, True), (None, 5, 4, False), (None, None, 1, True)}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(2, "", "b"), (5, "x", "c"), (None, "y", "e")], key=str)
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def test_a_full_filter_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "MAX_CELLS", 1)
    docs = spark.range(70000).selectExpr("id AS doc_id", "CAST(id % 60000 AS string) AS text")
    out = exact_copies.mark_copies(docs)
    assert out.where("kept").count() == 60000 and out.where("group_size = 2").count() == 20000
