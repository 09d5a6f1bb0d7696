import corpus_pipeline
from pointwatch.llm import byte_bpe
from tests.support import sf_dir


def test_stages_keep_clean_documents_and_columns(spark):
    folder = sf_dir("0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids"]
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()
    texts = out.select("text").distinct().count()
    assert texts == len(kept)


def test_stages_take_odd_rows(spark):
    folder = sf_dir("0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(3).selectExpr("CAST(NULL AS bigint) doc_id", "text", "lang", "source", "n_chars").unionByName(
        docs.limit(2).selectExpr("doc_id", "CAST(NULL AS string) text", "lang", "source", "n_chars")
    )
    for rows in (docs.unionByName(odd).unionByName(docs.limit(5)), docs.limit(0)):
        kept = rows
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, kept, folder)
            assert kept.columns[: len(docs.columns)] == docs.columns, name
        kept.count()
    assert byte_bpe.RANKS_FILE
