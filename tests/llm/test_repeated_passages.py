import hashlib
import random

import pyarrow as pa

from pointwatch.llm import repeated_passages
from tests.support import sf_dir


def brute_force(docs, length=repeated_passages.LENGTH):
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        if doc is not None:
            for i in range(len(data) - length + 1):
                run = hash(data[i : i + length])
                first[run] = min(first.get(run, doc), doc)
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1 if doc is not None else 0):
            if first[hash(data[i : i + length])] < doc:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_documents_match_brute_force(spark):
    folder = sf_dir("0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, repeated_passages.document_repeats(spark, folder).collect()), key=str)
    assert got == brute_force(docs) and sum(r[2] for r in got) > 0


def test_overlaps_edges_and_odd_rows(spark, monkeypatch):
    rng = random.Random(11)
    parts = ["".join(rng.choice("abé ") for _ in range(n)) for n in (30, 49, 50, 51, 80, 200)]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(6)))) for i in range(120)]
    docs += [(7, "a" * 400), (200, "a" * 130), (None, parts[5]), (201, None), (5, parts[5]), (5, parts[5]), (-3, parts[5] * 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS anchors").repartition(5)
    got = sorted(map(tuple, repeated_passages.repeat_report(frame).collect()), key=str)
    assert got == brute_force(docs)
    assert repeated_passages.find_repeats(frame).columns == [*frame.columns, "removed"]
    assert repeated_passages.repeat_report(frame.limit(0)).count() == 0


def test_pieces_hold_every_run(monkeypatch):
    text = "".join(random.Random(2).choice("abc") for _ in range(5000)).encode()
    whole = set(repeated_passages._segments(text)[0].tolist())
    monkeypatch.setattr(repeated_passages, "GROUP", 300)
    anchors, _, begin, end = repeated_passages._segments(text)
    assert set(anchors.tolist()) == whole
    runs = [run for a, b in zip(begin.tolist(), end.tolist()) for run in range(a, b - repeated_passages.LENGTH + 1)]
    assert runs == list(range(len(text) - repeated_passages.LENGTH + 1))


def test_shared_segments_are_found_across_batches():
    """Rows arrive in batches of any size; the answer must not depend on where they are cut."""
    rng = random.Random(5)
    rows = sorted({(rng.randrange(12), rng.randrange(4), rng.randrange(5)) for _ in range(150)})
    rows = [(a, 20 * a + 2 * s + 1, d) for a, s, d in rows]
    holder, holders = {}, {}
    for a, s, d in rows:
        holder.setdefault(s, d)
        holders.setdefault(a, set()).add(holder[s])
    want = {(d, s if d > holder[s] else s - 1) for a, s, d in rows if d > holder[s] or len(holders[a]) > 1}
    for size in (1, 2, 7, 200):
        batches = [
            pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[i : i + size])], ["anchor", "segment", "doc_id"])
            for i in range(0, len(rows), size)
        ]
        out = [tuple(r.values()) for b in repeated_passages._repeated_segments(iter(batches)) for r in b.to_pylist()]
        assert set(out) == want
