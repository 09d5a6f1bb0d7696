import random
import re

import numpy as np

from pointwatch.llm import jaccard_join
from tests.support import sf_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = {i: shingles(t) for i, t in docs}
    holders, parent = {}, {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        shared = {}
        for token in s:
            for other in holders.setdefault(token, []):
                shared[other] = shared.get(other, 0) + 1
            holders[token].append(i)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[other]) - n):
                a, b = root(i), root(other)
                parent[max(a, b)] = min(a, b)
    return sorted((i, len(s), root(i)) for i, s in sets.items())


def test_documents_match_brute_force(spark):
    folder = sf_dir("0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, jaccard_join.document_classes(spark, folder).collect()))
    assert got == brute_force(docs) and len({r[2] for r in got}) < len(got)


def edited(rng, words, share):
    return " ".join(rng.choice(["x", "y", "z"]) + str(rng.random()) if rng.random() < share else w for w in words)


def test_groups_of_edited_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "UNIT", 40)  # groups are dealt out to several tasks
    rng, docs = random.Random(3), []
    for size in (3, 8, 20, 29, 60, 150, 700):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        docs += [(len(docs) + i, edited(rng, words, rng.choice([0, 0.01, 0.02, 0.04]))) for i in range(150)]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.near_copy_classes(frame).collect())) == brute_force(docs)


def test_similar_sets_share_signatures():
    rng = np.random.default_rng(1)
    for n in [*range(5, 60), 95, 96, 120, 191, 200, 383, 500, 1000, 5000]:
        for _ in range(30):
            extra = rng.integers(0, n // 4 + 1)  # one set holds the other and up to a quarter more
            both = np.unique(rng.integers(0, 1 << 63, n + extra, dtype=np.uint64))
            part = np.sort(rng.permutation(both)[: len(both) - extra])
            if len(part) * 100 >= 80 * len(both):
                assert np.intersect1d(jaccard_join.signatures(both), jaccard_join.signatures(part)).size, n


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(7, text, 1), (5, text.upper(), 2), (None, text, 3), (3, None, 4), (2, "", 5), (9, "short", 6), (8, "short", 7), (8, "short", 7), (1, " \n", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = {tuple(r) for r in jaccard_join.near_copy_classes(docs).collect()}
    assert got == {(7, 3, 5), (5, 3, 5), (None, 3, None), (3, 0, 3), (2, 0, 2), (9, 1, 8), (8, 1, 8), (1, 0, 1)}
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.component for r in kept.collect()} == {2, 3, 4, 5, 7, 8}
    assert jaccard_join.near_copy_classes(docs.limit(0)).count() == 0


def test_a_large_group_of_copies_is_sent_a_few_times_only(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "UNIT", 40)
    sent = []
    deal = jaccard_join._units

    def counted(members):
        units = deal(members)
        sent.append(units.count())
        return units

    monkeypatch.setattr(jaccard_join, "_units", counted)
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    docs = [(i, " ".join([*words[:295], f"a{i}", *words[295:]])) for i in range(1500)]
    # These are close to one another and share much, but too little, with the others.
    docs += [(i, " ".join([*words[:240], *(f"b{k}" for k in range(60)), f"c{i}"])) for i in range(1500, 1520)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in jaccard_join.near_copy_classes(frame).collect()}
    assert got == {(i, 0 if i < 1500 else 1500) for i, _ in docs}
    assert sum(sent) < 5 * len(docs)  # all pairs of units would send each document 38 times
