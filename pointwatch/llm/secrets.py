"""Secrets in whole texts: fixed patterns, and a conditional random field for what they miss.

The patterns find assigned passwords and tokens, cloud access keys and long hexadecimal
strings.  The random field tags tokens as the beginning, inside or outside of a secret.
Its features are the token's shape, the neighbouring words, two facts about the whole
text and the token's place after a word that announces a secret.  It learns from the
patterns' own finds in a bounded, repeatable sample of texts (`SAMPLE_TEXTS`) and is
decoded by Viterbi's algorithm.  Announced tokens are learned and judged a second time
by that place alone, so that secrets of any form are found, those of letters only
included; `COMMON` words such as "the" are not taken for announced ones.  Plain words that
are neither `LONG` nor announced are always outside, so a text is decoded run by run
between them.  A tagged span counts as `tagged` unless it
touches a pattern's find.

Null texts are empty.  Spans count code points, the end exclusive.  Other columns pass
through; an existing column with the output's name is replaced.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.llm.tables import read_table

SAMPLE_TEXTS = 6_000
MAX_RUNS = 4_000  # runs of tokens learned from, those with a secret first
PASSES = 6
BITS = 14
LONG = 24
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

# Kinds in the order that breaks ties: name, pattern, the group whose length counts, least length.
PATTERNS = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Runs are taken whole, so asking for the least length at once finds the same ones.
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [p[0] for p in PATTERNS]
TAGGED = "tagged"

# Where a word may begin that the first pattern or `_ANNOUNCED` starts with.
ASSIGNING = ("passw", "secret", "token", "api")
ANNOUNCING = ("pass", "secret", "token", "credential", "api", "access", "private", "pwd", "pw", "pin")
# A word that announces a secret, and the tokens after it.
_ANNOUNCED = re.compile(
    r"""(?:password|passwd|passphrase|passcode|passkey|secret|token|credential|(?:api|access|private|secret)[\x20_-]?key|(?<![a-z])(?:pass|pwd|pw|pin))"""
    r"""s?["']?\s*[:=]\s*(?=((?:\S+\s*){1,4}))""",
    re.I,
)
# Function words that may follow such a word and a colon in prose, in English, German, French and Spanish.
COMMON = frozenset(
    """a all an and any are as at be but by can for from here how if in is it its may must never no none not of on one
    only or our see so that the then there these this those to use was we what when where which who why will with yes
    yet you your
    aber das der die ein eine es ist kein keine nicht oder und wie wir
    aucun c'est et la le les nous ou pas pour un une
    el los las es con del ninguno para por que se sin una uno y""".split()
)
_TOKEN = re.compile(r"\S+")
_OWN = 10  # features of a token's form, exact neighbours and text, which come first
Span = tuple[str, int, int]


def _matches_at(pattern: re.Pattern, text: str, starts: tuple[str, ...]) -> Iterator[re.Match]:
    """What `pattern.finditer` finds when every match begins with one of `starts` in either case.

    Searching for plain strings first is many times faster than trying the pattern everywhere.
    """
    low = text.lower()
    if len(low) != len(text):  # a few letters grow when lower-cased
        yield from pattern.finditer(text)
        return
    places = set()
    for word in starts:
        at = low.find(word)
        while at >= 0:
            places.add(at)
            at = low.find(word, at + 1)
    end = 0
    for at in sorted(places):
        if at >= end and (m := pattern.match(text, at)):
            yield m
            end = m.end()


def pattern_spans(text: str, values: bool = False) -> list[Span]:
    """What the patterns find, by start and then by kind; with `values`, without the names before them."""
    found = [
        (kind, *m.span(group if values else 0))
        for kind, pattern, group, least in PATTERNS
        for m in (_matches_at(pattern, text, ASSIGNING) if group else pattern.finditer(text))
        if m.end(group) - m.start(group) >= least
    ]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shape(token: str) -> str:
    kinds = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "0", token)))
    return kinds if len(kinds) <= 8 else f"mixed{min(len(kinds) // 8, 4)}"


@lru_cache(maxsize=1 << 16)
def _feature(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) & ((1 << BITS) - 1)


_NEXT = _feature("announced=0")
SPACE, DIGIT, SMALL, CAPITAL, SYMBOL, LETTER, WORD, MARK = (1 << k for k in range(8))


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The classes of every character, as bits."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        kinds[code] = c.isspace() * SPACE | c.isalnum() * (LETTER | WORD)
    for kind, members in (
        (DIGIT, "0123456789"), (SMALL, "abcdefghijklmnopqrstuvwxyz"), (CAPITAL, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (SYMBOL, r"#$%&*+/<=>@\^_|~"), (WORD, "_"), (MARK, "!?:"),
    ):
        kinds[[ord(c) for c in members]] |= kind
    return kinds


def candidate_tokens(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every token, and whether its form makes it a candidate.

    Candidates have a digit, a capital after a small letter or `LONG` characters, or a
    letter and a symbol, where a mark between two letters counts as one.
    """
    kinds = _classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    blank = np.concatenate(([True], kinds & SPACE > 0, [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, bool)
    strong, odd = kinds & DIGIT > 0, kinds & SYMBOL > 0
    strong[:-1] |= (kinds[:-1] & SMALL > 0) & (kinds[1:] & CAPITAL > 0)
    odd[1:-1] |= (kinds[1:-1] & MARK > 0) & (kinds[:-2] & kinds[2:] & WORD > 0)

    def holds(flags: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(flags, starts)

    return starts, ends, holds(strong) | (ends - starts >= LONG) | (holds(odd) & holds(kinds & LETTER > 0))


@lru_cache(maxsize=1 << 14)
def _form(token: str) -> tuple[int, ...]:
    """Features of what a token looks like."""
    inner = token.strip("\"'.,;:()[]{}|")
    return tuple(map(_feature, (
        f"shape={_shape(inner)}", f"length={min(12, len(inner) // 4)}", f"letters={any(map(str.isalpha, inner))}",
        f"variety={min(6, len(set(inner)) // 3)}", f"quoted={token[0] in chr(34) + chr(39)}",
    )))


def token_runs(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Runs of neighbouring candidate tokens: their spans and features."""
    starts, ends, chosen = candidate_tokens(text)
    announced: dict[int, int] = {}  # number of a token: its place after the announcing word
    for a in _matches_at(_ANNOUNCED, text, ANNOUNCING):
        for place, m in enumerate(_TOKEN.finditer(text, *a.span(1))):
            number = int(np.searchsorted(starts, m.start()))
            whole = number < len(starts) and starts[number] == m.start()
            if whole and not (place == 0 and m[0].strip("\"'.,;:()").lower() in COMMON):
                announced[number] = place
            elif place == 0:
                break  # prose, or the middle of a token
    chosen[list(announced)] = True
    numbers = np.flatnonzero(chosen)
    if not len(numbers):
        return
    about = [_feature(f"many={min(3, len(numbers) * 200 // (len(text) + 1))}"), _feature(f"assigns={'=' in text}"), _feature("bias")]

    def token(k: int) -> str:
        return text[starts[k] : ends[k]] if 0 <= k < len(starts) else ""

    for run in np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1):
        spans = list(zip(starts[run].tolist(), ends[run].tolist()))
        yield spans, [
            [
                *_form(text[a:b]), _feature("before=" + token(k - 1).lower()[-LONG:]),
                _feature("before2=" + token(k - 2).lower()[-LONG:]), _feature("after=" + token(k + 1).lower()[:12]),
                *about, _feature(f"announced={announced.get(k)}"),
            ]
            for k, (a, b) in zip(run.tolist(), spans)
        ]


class TokenTagger:
    """A linear-chain conditional random field over the three tags."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves  # features x tags; tag before x tag

    @classmethod
    def untrained(cls) -> TokenTagger:
        moves = np.zeros((3, 3))
        moves[OUTSIDE, INSIDE] = -1e9  # a secret starts with its beginning
        return cls(np.zeros((1 << BITS, 3)), moves)

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        return np.add.reduceat(self.weights[np.concatenate(rows)], np.cumsum([0, *map(len, rows[:-1])]))

    def decode(self, rows: list[list[int]]) -> list[int]:
        """The likeliest tags of a run (Viterbi)."""
        scores = self.scores(rows)
        best, back = self.moves[OUTSIDE] + scores[0], []
        for s in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(0))
            best = paths.max(0) + s
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def gradient(self, rows: list[list[int]], tags: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of `tags`: by token and tag, and by move."""
        scores, n = self.scores(rows), len(rows)
        forward, backward = np.empty((n, 3)), np.zeros((n, 3))
        forward[0] = self.moves[OUTSIDE] + scores[0]
        for i in range(1, n):
            forward[i] = np.logaddexp.reduce(forward[i - 1][:, None] + self.moves, axis=0) + scores[i]
        for i in range(n - 2, -1, -1):
            backward[i] = np.logaddexp.reduce(self.moves + scores[i + 1] + backward[i + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        by_tag, by_move = -np.exp(forward + backward - total), np.zeros((3, 3))
        by_move[OUTSIDE] += by_tag[0]
        by_tag[np.arange(n), tags] += 1
        by_move[OUTSIDE, tags[0]] += 1
        for i in range(1, n):
            by_move -= np.exp(forward[i - 1][:, None] + self.moves + scores[i] + backward[i] - total)
            by_move[tags[i - 1], tags[i]] += 1
        return by_tag, by_move

    def fit(self, runs: list[tuple[list[list[int]], list[int]]], passes: int = PASSES) -> TokenTagger:
        """Stochastic gradient ascent with a step for each weight that shrinks as it moves."""
        moved, turned = np.full_like(self.weights, 1e-2), np.full((3, 3), 1e-2)
        order = np.random.default_rng(5)
        for _ in range(passes):
            for k in order.permutation(len(runs)):
                rows, tags = runs[k]
                by_tag, by_move = self.gradient(rows, tags)
                used, where = np.unique(np.concatenate(rows), return_inverse=True)
                total = np.zeros((len(used), 3))
                np.add.at(total, where, np.repeat(by_tag, list(map(len, rows)), axis=0))
                moved[used] += total**2
                self.weights[used] += 0.3 * total / np.sqrt(moved[used]) - 1e-5 * self.weights[used]
                turned += by_move**2
                self.moves += 0.3 * by_move / np.sqrt(turned)
        return self


def _tags(spans: list[tuple[int, int]], base: list[Span]) -> list[int]:
    tags, last = [], None
    for a, b in spans:
        hit = next((s for s in base if s[1] < b and a < s[2]), None)
        tags.append(OUTSIDE if hit is None else INSIDE if last and hit[1] < last[2] else BEGIN)
        last = hit
    return tags


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> TokenTagger:
    """Learn the tagger from what the patterns find in a sample of `docs` (text)."""
    share = sample_texts / max(1, docs.count())
    sample = docs.select("text").where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)))

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"].drop_duplicates():
                base = pattern_spans(text, values=True)
                found += [(rows, tags, max(tags) > 0) for spans, rows in token_runs(text) for tags in [_tags(spans, base)]]
            yield pd.DataFrame({k: pd.Series([f[i] for f in found], dtype=object) for i, k in enumerate(("features", "tags", "secret"))})

    found = sample.mapInPandas(runs, "features array<array<int>>, tags array<int>, secret boolean")
    picked = found.distinct().orderBy(F.desc("secret"), F.xxhash64("features")).limit(MAX_RUNS).collect()
    # Every run twice: with all features, and by announcing words alone.
    return TokenTagger.untrained().fit([([list(r[k:]) for r in p.features], list(p.tags)) for p in picked for k in (0, _OWN)])


def tagged_spans(tagger: TokenTagger, text: str, base: list[Span]) -> list[Span]:
    """Spans that the tagger adds to the patterns' finds."""
    out: list[Span] = []
    for spans, rows in token_runs(text):
        for first in (0, _OWN) if any(_NEXT in r for r in rows) else (0,):
            found: list[Span] = []
            for (a, b), tag in zip(spans, tagger.decode([r[first:] for r in rows])):
                if tag == BEGIN:
                    found.append((TAGGED, a, b))
                elif tag == INSIDE:
                    found[-1] = (TAGGED, found[-1][1], b)
            known = [*base, *out]
            out += [s for s in found if not any(t[1] < s[2] and s[1] < t[2] for t in known)]
    return out


def find_secrets(docs: DataFrame, tagger: TokenTagger) -> DataFrame:
    """`docs` with `secrets`: kind, start and end of every secret in the text, in order."""
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    weights = (tagger.weights, tagger.moves)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def secrets(texts: pa.Array) -> pa.Array:
        model, out = TokenTagger(*weights), []
        for value in texts:
            text = value.as_py() or ""
            base = pattern_spans(text)
            spans = sorted(base + tagged_spans(model, text, base), key=lambda s: (s[1], [*KINDS, TAGGED].index(s[0])))
            out.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
        return pa.array(out, pa.list_(pa.struct(fields)))

    return docs.withColumn("secrets", secrets("text"))


def secret_report(docs: DataFrame, tagger: TokenTagger) -> DataFrame:
    found = find_secrets(docs.select("doc_id", "text"), tagger)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(of(*KINDS)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the secrets in its text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return secret_report(docs, train(docs))
