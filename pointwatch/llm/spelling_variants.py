"""Group spelling variants: words one edit apart, found by pivotal grams.

The bigrams of a word are ordered from rare to common over all words, then by place.  Its
prefix holds the first `PREFIX`, and for being found one more, if that is the last one's
bigram a place further on, where an edit may have moved it.  Two bigrams of the prefix that
don't overlap are its pivots; dynamic programming over their
places finds the pair that cuts the word most evenly.  One edit spoils one of two disjoint
bigrams at most, so of two near words, the one whose prefix ends earlier has a pivot in the
prefix of the other.  The edit lies before the second pivot, behind the first one or
between them, and all else agrees.  Pivots are looked up by what agrees in each of these
cases and by the lengths that one edit allows.  Only words that meet there are compared.

A word's form is the near word that occurs most often, if it occurs `RATIO` times as often
as the word or more; ties go to the first in code-point order.  Forms lead on to the root.
Counts grow with every step, so there are no circles.

Null and empty texts have no words.  Repeated rows count again.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointwatch.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
PREFIX = 5
SHORT = 32  # letters up to which both pivots are looked up together
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def text_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id and `word` for every run of `min_length` letters or more; only A-Z are lower-cased."""
    plain = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(plain, F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """word and n, its occurrences, for words that are long and frequent enough."""
    counts = words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def _gram_order(vocab: DataFrame) -> dict[str, int]:
    """The rank of every bigram, rare ones first; 90 letters give 8,100 bigrams at most."""
    places = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counts = vocab.select(F.explode(places).alias("gram")).groupBy("gram").count().collect()
    return {gram: rank for rank, (_, gram) in enumerate(sorted((n, g) for g, n in counts))}


def choose_pivots(places: list[int], size: int) -> tuple[int, int]:
    """Of bigrams at `places` (in order), the two disjoint ones that best cut the word in thirds."""
    best = first = None  # the best pair so far; the best first pivot that ends before this place
    ended = 0
    for place in places:
        while places[ended] <= place - 2:
            first = min(filter(None, (first, (abs(3 * (places[ended] + 2) - size), places[ended]))))
            ended += 1
        if first:
            pair = first[0] + abs(3 * (size - place) - size), first[1], place
            best = min(filter(None, (best, pair)))
    return best[1], best[2]


def _hashes(letters: Iterable[str]) -> list[int]:
    """Hashes of the first 0, 1, 2, ... letters."""
    return list(accumulate(letters, lambda h, c: (h * _BASE + ord(c)) % _PRIME, initial=0))


def _signature(word: str, order: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """The prefix's last bigram, what the pivots are looked up by and what the prefix is found by.

    The keys are hashes of lengths and parts; tuples of numbers hash alike in every process.
    """
    size = len(word)
    grams = sorted((order[word[i : i + 2]], i) for i in range(size - 1))
    rank, place = grams[:PREFIX][-1]
    head, tail = _hashes(word), _hashes(reversed(word))[::-1]  # up to a place, and from it on
    one, two = choose_pivots(sorted(i for _, i in grams[:PREFIX]), size)
    if size <= SHORT:
        agree = [(0, tail[one + 2]), (1, head[two]), (2, head[one + 2], tail[two])]
    else:
        agree = [(0, tail[two]), (1, head[one + 2])]
    wanted = [hash((n, *part)) for part in agree for n in (size - 1, size, size + 1)]
    prefix = sorted(i for r, i in grams[: PREFIX + 1] if (r, i) <= (rank, place + 1))
    if size <= SHORT + 1:
        parts = [(0, tail[i]) for i in range(1, prefix[-1] + 1)] + [(1, head[i]) for i in range(prefix[0] + 2, size)]
        parts += [(2, head[i + 2], tail[j]) for i in prefix for j in prefix if j >= i + 2]
    else:
        parts = [part for i in prefix for part in ((0, tail[i]), (1, head[i + 2]))]
    return rank << 32 | place, wanted, [hash((size, *part)) for part in parts]


def signatures(vocab: DataFrame) -> DataFrame:
    """`vocab` (word, n) with last, pivots and prefix: where each word looks and where it is found."""
    order = _gram_order(vocab)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            found = list(zip(*(_signature(w, order) for w in batch["word"].to_pylist()))) or [[], [], []]
            columns = [pa.array(x, t) for x, t in zip(found, types)]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *columns], ["word", "n", "last", "pivots", "prefix"])

    return vocab.select("word", "n").mapInArrow(sign, "word string, n long, last long, pivots array<long>, prefix array<long>")


def near_words(signed: DataFrame) -> DataFrame:
    """word, near, near_n: all words that are one edit apart, each pair in both directions."""
    seek = signed.select(F.explode("pivots").alias("key"), "last", "word", "n")
    held = signed.select(
        F.explode("prefix").alias("key"), F.col("last").alias("_last"), F.col("word").alias("_word"), F.col("n").alias("_n")
    )
    near = (F.col("last") <= F.col("_last")) & (F.levenshtein("word", "_word", 1) == 1)
    pairs = seek.join(held, "key").where(near)
    ways = F.array(
        F.struct("word", F.col("_word").alias("near"), F.col("_n").alias("near_n")),
        F.struct(F.col("_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.explode(ways).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """word and root for every word with a form; each round doubles the steps taken."""
    step, reached = 0, materialize(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0")
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if reached.join(beyond, "root", "left_semi").isEmpty():
            return reached
        step += 1
        moved = reached.join(beyond, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        reached = materialize(moved, f"{folder}/roots-{step}")


def spelling_variants(words: DataFrame, folder: str) -> DataFrame:
    """word, form, root, n, n_near, form_n for the vocabulary of `words` (one row per occurrence).

    `folder` is a new shared folder for the steps in between.
    """
    signed = materialize(signatures(materialize(vocabulary(words), f"{folder}/vocabulary")), f"{folder}/signatures")
    best = near_words(signed).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    )
    leads = -F.col("_best.less") >= RATIO * F.col("n")
    found = materialize(
        signed.select("word", "n").join(best, "word", "left").select(
            "word", F.when(leads, F.col("_best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("_best.less")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    roots = _roots(found.where("form IS NOT NULL"), folder)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
