"""Benchmark passages in training documents, found through a positional inverted index.

Each benchmark text is cut into windows of `WINDOW` consecutive words; a shorter text is
one window.  The terms of all windows are counted over the whole corpus, and the `LISTS`
rarest terms of each window are chosen; a window with a term that the corpus lacks is
dropped at once.  The index stores the postings of the chosen terms: text, term and
position.  A window starts with its rarest term's list, moved back by the term's place in
the window, and intersects it with the lists of the other chosen terms in the same way.
What is left is confirmed once a text, against its words.

Postings are a few bytes a word and hold rare terms only, so neither the length of a text
nor the copies of it make them large.  Windows and vocabularies are broadcast up to
`BROADCAST_WINDOWS` rows; beyond that, Spark joins them with a shuffle.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  Null
texts have no words.  A verdict depends on the text only, so rows with repeated or null
ids each get the verdict of their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.llm.tables import read_table
from pointwatch.session import job_dir, materialize

WINDOW = 13
MIN_SHARE = 20  # contaminated: at least one word in so many is hit
BROADCAST_WINDOWS = 500_000
LISTS = 3  # posting lists that are intersected for each window

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _phrase(words: Column) -> Column:
    return F.translate(F.concat_ws(" ", words), _UPPER, _LOWER)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items' texts: phrase, its length and the items that hold it."""
    words = items.select(
        F.col("item_id").cast("string").alias("item"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = words.select("item", "words", F.explode(starts).alias("start"))
    return (
        cut.select("item", _phrase(F.slice("words", F.col("start"), F.lit(window))).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("length", F.size(F.split("phrase", " ")))
    )


def _sized(side: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(side) if rows <= BROADCAST_WINDOWS else side


def _postings(docs: DataFrame, terms: DataFrame, rows: int) -> DataFrame:
    """text_key, position and term for every place of `terms` (term) in `docs` (text).

    Terms are single words in lower case, which a word of a text becomes by itself: some
    letters are lower-cased by what stands around them.
    """
    words = docs.select(
        F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", SEPARATORS)).alias("position", "word")
    )
    return words.select("text_key", "position", F.lower("word").alias("term")).join(_sized(terms, rows), "term")


def rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """`windows` with `lists`, their rarest terms in the corpus with their places, the rarest first.

    Windows with fewer than `LISTS` words repeat the first one.
    """
    terms = windows.select("phrase", F.posexplode(F.split("phrase", " ")).alias("place", "word")).withColumn(
        "term", F.lower("word")
    )
    vocabulary = terms.select("term").distinct()
    counts = _postings(docs, vocabulary, vocabulary.count()).groupBy("term").agg(F.count("*").alias("n"))
    ranked = terms.join(counts, "term", "left").groupBy("phrase").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place"))).alias("all")
    )
    lists = F.transform(F.sequence(F.lit(0), F.lit(LISTS - 1)), lambda k: F.coalesce(F.get("all", k), F.get("all", F.lit(0))))
    return windows.join(ranked.where(F.col("all")[0]["n"] > 0).select("phrase", lists.alias("lists")), "phrase")


def find_windows(docs: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """Where windows occur in `docs` (text): one row per text_key, start and window.

    `text_key` is a hash of the text, so copies are searched once.  With `slack`, a window
    also matches in proximity: all its words lie within its length plus `slack` words on
    either side of where it would start and end.  The chosen terms and their postings are
    written to a new folder under the session's shared one.
    """
    folder = job_dir(docs.sparkSession, "phrase_index")
    chosen = materialize(rarest_terms(docs, windows), f"{folder}/windows")
    n = chosen.count()
    terms = chosen.select(F.explode("lists.term").alias("term")).distinct()
    postings = materialize(_postings(docs, terms, n * LISTS).distinct(), f"{folder}/postings")

    rarest = chosen.select("phrase", "length", "items", "lists", F.col("lists")[0]["term"].alias("term"))
    starts = postings.join(_sized(rarest, n), "term").withColumn("start", F.col("position") - F.col("lists")[0]["place"])
    if not slack:
        starts = starts.where("start >= 0")
    for k in range(1, LISTS):
        other = postings.select(F.col("text_key").alias("_text"), F.col("term").alias("_term"), F.col("position").alias("_at"))
        term = F.col("lists")[k]
        same = (F.col("text_key") == F.col("_text")) & (term["term"] == F.col("_term"))
        if slack:
            first = F.col("start") - slack
            meets = F.col("_at").between(first, F.col("start") + F.col("length") + slack - 1)
        else:
            meets = F.col("start") + term["place"] == F.col("_at")
        starts = starts.join(other, same & meets, "left_semi")
    left = materialize(starts.select("text_key", "start", "length", "phrase", "items"), f"{folder}/starts")
    return _confirmed(docs, left, slack)


def _confirmed(docs: DataFrame, starts: DataFrame, slack: int) -> DataFrame:
    """The `starts` whose window is really there, with `exact`."""
    places = starts.groupBy(F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("start", "length", "phrase", "items")).alias("places")
    )
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(places, F.col("text_key") == F.col("_key"))
    # Exploding the one array of words keeps Spark from splitting the text again for every place.
    split = texts.select("text_key", "places", F.explode(F.array(F.split("text", SEPARATORS))).alias("words"))

    def exact(place: Column) -> Column:
        here = F.slice("words", F.greatest(place["start"], F.lit(0)) + 1, place["length"])
        return (place["start"] >= 0) & (_phrase(here) == place["phrase"])

    def near(place: Column) -> Column:
        first = F.greatest(place["start"] - slack, F.lit(0))
        around = F.slice("words", first + 1, place["start"] + place["length"] + slack - first)
        return F.size(F.array_except(F.split(place["phrase"], " "), F.split(_phrase(around), " "))) == 0

    found = F.filter("places", lambda p: exact(p) | near(p) if slack else exact(p))
    marked = F.transform(found, lambda p: p.withField("exact", exact(p)) if slack else p.withField("exact", F.lit(True)))
    return split.select("text_key", F.explode(marked).alias("place")).select("text_key", "place.*").distinct()


def judge(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per distinct text with a hit: text_key, words hit and the items they come from."""
    matches = find_windows(docs, benchmark_windows(benchmark))
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "spans",
        nothing,
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("words"),
            F.greatest(span["end"], seen["end"]).alias("end"),
        ),
    )["words"]
    hit = matches.groupBy("text_key").agg(spans.alias("spans"), F.collect_set("items").alias("items"))
    return hit.select(
        "text_key", covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")
    )


def _with_verdict(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with `_n_words`, `_n_hit`, `_items` and `_contaminated` for each row's text."""
    hit = judge(docs.select("text"), benchmark).select(
        F.col("text_key").alias("_key"), F.col("n_hit").alias("_hit"), F.col("items").alias("_found")
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    n_hit = F.coalesce("_hit", F.lit(0).cast("long"))
    return (
        docs.withColumns({"_n_words": n_words})
        .join(hit, F.xxhash64("text") == F.col("_key"), "left")
        .withColumns({"_n_hit": n_hit, "_items": F.coalesce("_found", F.array().cast("array<string>"))})
        .withColumn("_contaminated", (F.col("_n_hit") > 0) & (F.col("_n_hit") * MIN_SHARE >= F.col("_n_words")))
        .drop("_key", "_hit", "_found")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no more than a trace of the benchmark; columns unchanged."""
    return _with_verdict(docs, benchmark).where(~F.col("_contaminated")).select(*docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    narrow = docs.select("doc_id", "text")
    return _with_verdict(narrow, benchmark).select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_hit").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        F.col("_contaminated").alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and the verdict on it."""
    return contamination_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
