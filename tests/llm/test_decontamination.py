import hashlib
import re

from pointwatch.llm import decontamination as d
from tests.support import sf_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, size=d.WINDOW):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def result(spark, docs, items, schema="doc_id long, text string"):
    report = d.contamination_report(spark.createDataFrame(docs, schema), spark.createDataFrame(items, "item_id long, text string"))
    return sorted(map(tuple, report.collect()), key=str)


def test_documents_match_brute_force(spark):
    folder = sf_dir("0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted(map(tuple, d.contaminated_documents(spark, folder).collect()), key=str)
    assert got == brute_force(docs, items) and any(r[5] for r in got)


def test_odd_rows(spark):
    passage = "One two THREE four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = [
        (1, None), (2, ""), (3, "..."), (4, f"--{passage}!"), (4, "other"), (None, passage), (None, "x"),
        (5, f"{passage} {passage}"), (5, f"{passage} {passage}"), (6, "école Été"), (7, "école été"), (8, "école été " * 3),
        (9, "filler " * 400 + passage), (10, "two three four"),
    ]
    items = [(10, passage), (9, passage.upper()), (3, "école été"), (4, None), (5, "!"), (None, "x"), (6, "absent word")]
    got = result(spark, docs, items)
    expected = brute_force(docs, [i for i in items if i[0] is not None])
    assert [r for r in got if r[:2] != (None, 1)] == [r for r in expected if r[:2] != (None, 1)]
    assert d.contamination_report(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    ).where("contaminated").count() == 0
    assert result(spark, [], items) == []


def test_filter_keeps_columns_and_clean_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d", "p"), (2, "e f g", "q"), (None, None, "r")], "doc_id long, text string, items string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    for limit in (0, d.BROADCAST_WINDOWS):  # joined with a shuffle, then by broadcast
        monkeypatch.setattr(d, "BROADCAST_WINDOWS", limit)
        assert sorted(map(tuple, d.drop_contaminated(docs, items).collect()), key=str) == [(2, "e f g", "q"), (None, None, "r")]


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "x red big apple y"), (2, "apple " + "x " * 9 + "red")], "doc_id long, text string")
    windows = d.benchmark_windows(spark.createDataFrame([(1, "red apple")], "item_id long, text string"))
    keys = {r.key: r.doc_id for r in docs.selectExpr("doc_id", "xxhash64(text) AS key").collect()}
    assert {(keys[r.text_key], r.exact) for r in d.find_windows(docs, windows, slack=2).collect()} == {(1, False)}
    assert d.find_windows(docs, windows).count() == 0


def test_letters_that_depend_on_their_neighbours(spark):
    """A Greek sigma is lower-cased by its place in the text; windows are found all the same."""
    docs = [(1, "x y a1 b2 c3 d4 ΟΔΟΣ.Α z"), (2, "a1 b2 c3 d4 οδος"), (3, "A1 B2 C3 D4 ΟΔΟΣ"), (4, "İ a1 b2 c3 d4 ΟΔΟΣ")]
    items = [(1, "a1 b2 c3 d4 ΟΔΟΣ")]
    got = result(spark, docs, items)
    assert got == brute_force(docs, items) and [r[2] for r in got] == [5, 0, 5, 5]


def test_many_copies_and_a_long_text(spark):
    """Copies share their postings; a long text with the passage in many places is searched once."""
    passage = "alpha beta gamma delta " * 5
    docs = [(i, f"start {passage} end") for i in range(300)] + [(999, ("filler words here " * 50 + passage) * 100)]
    items = [(1, passage), (2, "alpha beta")]
    assert result(spark, docs, items) == brute_force(docs, items)
