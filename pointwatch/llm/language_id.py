"""Language of whole texts: the family first, then one-versus-one within the family.

A text is described by the relative frequencies of its hashed letter runs (one to
three bytes of lower-cased text, everything but letters read as a blank).  Linear
support vector machines separate each pair of families, and each pair of languages
that share a family.  The family with most pairwise votes is predicted first; then
only its own languages compete.

The machines learn from a bounded, repeatable sample of labelled rows
(`ROWS_PER_LANGUAGE`), one Spark task for each pair.  Every text is then scored over
its whole length, in pieces, so that long texts need no more memory.

Null texts and texts without a letter get `und` and score 0.  Other columns pass
through; existing columns with an output's name are replaced.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.llm.tables import read_table

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 400
BITS = 13
PIECE = 1 << 20  # bytes described at a time
BIAS = 0.3  # the constant that every learned row ends in

# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "germanic": ["af", "da", "de", "en", "nl", "no", "sv"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True
_LOWER[~_LETTER & ~((np.arange(256) >= 65) & (np.arange(256) < 91))] = 32


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def letter_runs(text: str) -> np.ndarray:
    """How often each hashed run of one to three bytes occurs, as shares of all runs."""
    data = text.encode("utf-8", "replace")
    counts = np.zeros(1 << BITS, np.int64)
    for at in range(0, len(data), PIECE):
        # Two bytes of overlap keep the runs that cross a cut.
        b = _LOWER[np.frombuffer(data, np.uint8, min(PIECE, len(data) - at) + min(at, 2), at - min(at, 2))]
        b = np.concatenate(([32], b, [32])).astype(np.uint32)
        b = b[np.concatenate(([True], (b[1:] != 32) | (b[:-1] != 32)))]
        two = b[1:] * 257 + b[:-1]
        codes = np.concatenate((b, two, two[1:] * 257 + b[:-2]))
        codes *= np.uint32(2654435761)
        codes >>= np.uint32(32 - BITS)
        counts += np.bincount(codes, minlength=1 << BITS)
    return (np.sqrt(counts) / max(1.0, np.sqrt(counts.sum()))).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, passes: int = 40, strength: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine (bias last); y holds -1 and 1, x ends in a constant."""
    w, mean, step = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float64), 0
    order = np.random.default_rng(7)
    for p in range(passes):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // 16)):
            step += 1
            rate = 1 / (strength * (step + 1000))
            wrong = rows[y[rows] * (x[rows] @ w) < 1]
            w *= 1 - rate * strength
            w += (rate / len(rows)) * (y[wrong] @ x[wrong])
            if p >= passes // 2:
                mean += w
    mean[-1] *= BIAS
    return (mean / max(1, step - step * (passes // 2) // passes)).astype(np.float32)


def _snippets(text: str) -> list[str]:
    """The text and a few of its own short runs of words, so that short texts are learned too."""
    words = text.split()
    return [text, *(" ".join(words[i : i + 4]) for i in range(0, min(len(words), 120), 40))]


def _fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
    one, other = rows["one"].iloc[0], rows["other"].iloc[0]
    rows = rows.sort_values(["side", "text"])
    texts = [(s, 1.0 if side == one else -1.0) for t, side in zip(rows["text"], rows["side"]) for s in _snippets(t)]
    x, y = np.full((len(texts), (1 << BITS) + 1), BIAS, np.float32), np.array([v for _, v in texts], np.float32)
    for row, (t, _) in zip(x, texts):
        row[:-1] = letter_runs(t)
    return pd.DataFrame({"one": [one], "other": [other], "weights": [fit_svm(x, y).tolist()]})


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> dict:
    """Fit the pairwise machines on `labelled` (text, lang); returns languages and weights.

    Of each language, the distinct texts whose hashes lie below a limit are learned: about
    `rows_per_language`, and the same ones on every run.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    texts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(texts)
    families = {x: family_of(x) for x in languages}
    pairs = [(a, b, [(x, f) for x, f in families.items() if f in (a, b)]) for a, b in combinations(sorted(set(families.values())), 2)]
    pairs += [(a, b, [(a, a), (b, b)]) for a, b in combinations(languages, 2) if families[a] == families[b]]
    model = {"languages": families, "families": [], "within": []}
    if not pairs:
        return model
    spark = labelled.sparkSession
    sides = spark.createDataFrame(
        [(x, a, b, side) for a, b, members in pairs for x, side in members], "lang string, one string, other string, side string"
    )
    share = F.lit(0.0)
    for x, n in texts.items():
        share = F.when(F.col("lang") == x, rows_per_language / n).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()
    fitted = sample.join(F.broadcast(sides), "lang").groupBy("one", "other").applyInPandas(
        _fit_pair, "one string, other string, weights array<float>"
    )
    for r in fitted.collect():
        same_family = r.one in families and r.other in families and families[r.one] == families[r.other]
        kind = "within" if same_family else "families"
        model[kind].append((r.one, r.other, np.array(r.weights, np.float32)))
    for kind in ("families", "within"):
        model[kind].sort(key=lambda m: m[:2])
    return model


def _vote(x: np.ndarray, names: list[str], machines: list) -> tuple[str, float]:
    """The name with most pairwise votes (margins break ties) and how clear the choice was."""
    if len(names) == 1:
        return names[0], 1.0
    votes = dict.fromkeys(names, 0.0)
    sure = {}
    for one, other, w in machines:
        if one in votes and other in votes:
            chance = 1 / (1 + np.exp(-2.0 * float(x @ w[:-1] + w[-1])))
            winner, p = (one, chance) if chance >= 0.5 else (other, 1 - chance)
            votes[winner] += 1 + p / 1000
            sure[winner] = min(sure.get(winner, 1.0), p)
    best = max(names, key=lambda n: votes[n])
    return best, sure.get(best, 0.0)


def predict_text(model: dict, text: str | None) -> tuple[str, float]:
    languages = model["languages"]
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    x = letter_runs(text)
    family, sure = _vote(x, sorted(set(languages.values())), model["families"])
    language, within = _vote(x, sorted(n for n, f in languages.items() if f == family), model["within"])
    return language, min(1.0, float(sure * within))


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1), from the text alone."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [predict_text(model, t.as_py()) for t in texts]
            yield pa.array([{"lang": a, "score": b} for a, b in found], kind)

    out = docs.withColumn("_language", language("text"))
    return out.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")


def held_out():
    """Documents that are never learned from: a quarter, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def keep_known(docs: DataFrame, languages: Collection[str] | None = None, min_score: float = 0.0) -> DataFrame:
    """The documents in one of `languages`, as far as their own labels teach it; columns unchanged.

    Texts without a letter go, and so do those predicted with a score below `min_score`.
    None stands for every language that the labels name.  Without any label nothing can be
    learned and nothing goes.
    """
    model = train(docs.where(~held_out()))
    if not model["languages"]:
        return docs
    wanted = sorted(model["languages"] if languages is None else languages)
    return predict(docs.withColumn("_row", F.struct("*")), model).where(
        F.col("lang_pred").isin(wanted) & (F.col("score") >= min_score)
    ).select("_row.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    return predict(docs.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
