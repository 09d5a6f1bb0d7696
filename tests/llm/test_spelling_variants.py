"""Spelling variants against a comparison of all words, on words made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pointwatch.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_comparing(counts: dict) -> dict:
    vocab = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out = {}
    for w, n in vocab.items():
        near = [x for x in vocab if one_edit(w, x)]
        best = min(near, key=lambda x: (-vocab[x], x), default=None)
        leads = best is not None and vocab[best] >= 5 * n
        out[w] = [best if leads else None, w, n, len(near), vocab[best] if leads else None]
    for w, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(row) for w, row in out.items()}


def made_up_counts() -> dict:
    pick = random.Random(8)
    words = {"".join(pick.choice(["ab", "ba", "né", "xi", "o", "aa"]) for _ in range(pick.randrange(3, 6))) for _ in range(150)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "a" * 31, "a" * 32, "a" * 33, "a" * 34, "ab" * 20, "ab" * 20 + "a", "b" + "ab" * 20}
    for w in sorted(words):
        i = pick.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + "z" + w[i:], w[:i] + "q" + w[i + 1 :]}
    return {w: pick.choice([1, 4, 5, 6, 25, 30, 150, 160, 900]) for w in sorted(words)}


def test_matches_a_comparison_of_all_words(spark, tmp_path):
    counts = made_up_counts()
    words = spark.createDataFrame(list(counts.items()), "word string, times int")
    rows = words.select("word", F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias("near"))
    got = {r.word: tuple(r)[1:] for r in sv.spelling_variants(rows, str(tmp_path / "run")).collect()}
    want = by_comparing(counts)
    assert got == want
    assert any(row[0] and row[1] != row[0] for row in want.values())  # some roots are two steps away


def test_words_of_texts(spark):
    texts = [(1, "Straße ÉTUDES étudeS x×y÷zab short"), (2, None), (3, ""), (4, "L'Avenir\tavenir-AVENIR")]
    got = sorted(tuple(r) for r in sv.text_words(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    assert got == [(1, "straße"), (1, "x×y÷zab"), (1, "Études"), (1, "études"), (4, "avenir"), (4, "avenir"), (4, "avenir")]


def test_very_long_words(spark, tmp_path):
    long = "abcdefghij" * 5000
    words = spark.createDataFrame([(long,)] * 25 + [(long[:-3] + long[-2:],)] * 5, "word string")
    rows = sv.spelling_variants(words, str(tmp_path / "run")).collect()
    assert {(len(r.word), r.form == long, r.n_near) for r in rows} == {(50000, False, 1), (49999, True, 1)}


def test_empty_vocabulary(spark, tmp_path):
    empty = spark.createDataFrame([], "word string")
    assert sv.spelling_variants(empty, str(tmp_path / "run")).count() == 0
