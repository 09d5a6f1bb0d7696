from pointwatch.llm import language_id
from tests.support import sf_dir


def test_held_out_accuracy(spark):
    folder = sf_dir("0.01")
    found = language_id.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_long_texts_count_whole(monkeypatch):
    text = "un mot et puis encore " * 500 + "the rest is different " * 500
    whole = language_id.letter_runs(text)
    monkeypatch.setattr(language_id, "PIECE", 1000)  # a cut recounts two bytes in a thousand
    assert abs(language_id.letter_runs(text) - whole).max() < 0.02


def test_odd_rows(spark):
    # Made-up sentences, enough for a small model.
    rows = [(i, t, x) for i in range(20) for t, x in ((f"the thing with that {i}", "en"), (f"que los para ella {i}", "es"))]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(labelled)
    docs = spark.createDataFrame(
        [(1, None, 1), (None, "12 34 !?", 2), (3, "the that with", 3), (3, "the that with", 3), (4, "", None)],
        "doc_id long, text string, score int",
    )
    out = language_id.predict(docs, model).collect()
    assert sorted(r.lang_pred for r in out) == ["en", "en", "und", "und", "und"]
    assert language_id.predict(docs.limit(0), model).count() == 0
    nothing = language_id.train(labelled.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}


def test_documents_without_letters_go(spark):
    rows = [(i, "the thing with that", "en") for i in range(40)] + [(50, "1 2 3", "en"), (51, None, None), (None, "more", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.keep_known(docs)
    assert kept.columns == docs.columns and kept.count() == 41
    assert language_id.keep_known(docs.drop("lang").selectExpr("*", "CAST(NULL AS string) AS lang")).count() == 43


def test_copies_do_not_crowd_out_other_texts(spark):
    # Made-up texts: one of each language's is repeated many times.
    rows = [(f"{word} {i:b} {word}".replace("0", "o").replace("1", "l"), lang) for lang, word in (("en", "the house"), ("fr", "les maisons")) for i in range(40)]
    rows += [("zzz", lang) for lang in ("en", "fr") for _ in range(20000)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), 30)
    assert [language_id.predict_text(model, t)[0] for t in ("the house", "les maisons")] == ["en", "fr"]


def test_only_wanted_languages_stay(spark):
    # Made-up sentences; the columns share names with what is worked out.
    rows = [(i, t, x, "s", i) for i in range(40) for t, x in ((f"the thing with that {i}", "en"), (f"que los para ella {i}", "es"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, lang_pred long")
    kept = language_id.keep_known(docs, ["en"], 0.5)
    assert kept.columns == docs.columns
    assert {r.lang for r in kept.collect()} == {"en"} and kept.count() == 40
    assert {r.score for r in kept.collect()} == {"s"}
    assert language_id.keep_known(docs, ["fr"]).count() == 0 and language_id.keep_known(docs, min_score=1.1).count() == 0
