"""Remove passages that an earlier document already holds, by refining q-gram buckets.

Texts are byte strings.  A byte goes if it lies in a run of `LENGTH` bytes that also
starts in a document with a smaller doc_id.

As in bucket-pointer refinement of a suffix array, a position's bucket is named by the
8 bytes that start there; the name for 16 bytes comes from the names at the position
and 8 bytes on, the name for 32 from those, and so on up to `LENGTH`.  Names are 64-bit
hashes, so they agree between tasks.  Buckets are refined only where a match is
possible:

1. Of the 16-byte buckets that a run of `LENGTH` bytes touches, the one with the lowest
   name is its anchor.  Equal runs have equal anchors at equal places.  Neighbouring runs
   with one anchor form a segment, named from the buckets that cover it.
2. A segment that an earlier document holds as a whole is removed at once.  Of the others,
   only those go on whose anchor occurs in different segments of different documents.
3. Their bytes are refined to full-length buckets, sorted by document, and every run whose
   bucket has an earlier document is removed.

Buckets are sorted streams.  However many documents repeat a segment, its bytes are sent
once, by the first of them.

Null texts are empty.  Rows without a doc_id have no place in the order: they lose
nothing and no other row loses anything to them.  Rows that share a doc_id don't count
as earlier than one another.  Other columns pass through; an existing column with an
output's name is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from pointwatch.llm.shingles import mix
from pointwatch.llm.tables import read_table

LENGTH = 50
ANCHOR = 16
SPAN = LENGTH - ANCHOR + 1  # anchors to choose from in one run
COVER = (*range(0, LENGTH - ANCHOR, ANCHOR), LENGTH - ANCHOR)  # places of buckets that cover a run
GROUP = 1 << 19  # bytes handled at a time; longer texts are handled alone
SPANS = ArrayType(StructType().add("begin", LongType()).add("end", LongType()))
_PLACE = (1 << 20) - 1
# Segment names are only compared within one anchor or one document, so 48 bits tell them
# apart; the two zero bytes compress well in the largest shuffle.
SHORTEN = np.uint64(16)
WHOLE = np.uint64(1)  # lowest bit of a segment's name; cleared where only parts may be repeated

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(names: np.ndarray, step: int) -> np.ndarray:
    """Names of buckets `step` bytes longer, from the names here and `step` bytes on."""
    return mix(names[: len(names) - step] * _A + names[step:] * _B)


def _names(data: bytes, length: int) -> np.ndarray:
    """The bucket name of the `length` bytes from every position."""
    names = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,)) if len(data) > 7 else np.zeros(0, np.uint64)
    at = 8
    while at < length:
        step = min(at, length - at)
        names, at = _pair(names, step) if len(names) > step else np.zeros(0, np.uint64), at + step
    return names


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Pieces that together hold every run once, small enough for the place bits."""
    for at in range(0, max(1, len(data) - LENGTH + 1), GROUP):
        yield at, data[at : at + GROUP + LENGTH - 1]


def _segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor name, segment name, begin, end) of every segment of a text, in order."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for offset, piece in _pieces(data):
        names = _names(piece, ANCHOR)
        if len(names) < SPAN:
            continue
        # The place in the low bits tells which of the lowest came first.
        low = (names & ~np.uint64(_PLACE)) | np.arange(len(names), dtype=np.uint64)
        width = 1
        while width * 2 <= SPAN:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        if width < SPAN:
            low = np.minimum(low[: len(low) - (SPAN - width)], low[SPAN - width :])
        first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        last = np.concatenate((first[1:], [len(low)])) - 1
        segment = (last - first).astype(np.uint64)
        for step in COVER:  # the first and the last run cover the segment
            segment = mix(segment * _A + names[first + step] * _B + names[last + step])
        anchor = names[(low[first] & np.uint64(_PLACE)).astype(np.int64)]
        found.append((anchor, segment >> SHORTEN | WHOLE, first + offset, last + offset + LENGTH))
    return tuple(map(np.concatenate, zip(*found)))


def _name_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct segments of each document."""
    for batch in batches:
        out = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for text, doc in zip(batch["text"], batch["doc_id"].to_pylist()):
            anchor, segment, _, _ = _segments(text.as_py().encode())
            distinct, at = np.unique(segment, return_index=True)
            out.append((anchor[at], distinct, np.full(len(at), doc)))
        columns = [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*out)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "segment", "doc_id"])


def _repeated_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (anchor, segment, doc_id), the segments that may lose bytes.

    Segments with an earlier holder keep the `WHOLE` bit.  The others are first holders whose
    anchor has another segment with another first holder, so they may share some runs.
    """
    held = [np.zeros(0, np.int64)] * 3  # first holders of the last anchor's segments
    for batch in batches:
        anchor, segment, doc = (
            np.concatenate((h, batch[c].to_numpy())) for h, c in zip(held, ("anchor", "segment", "doc_id"))
        )
        if not len(doc):
            continue
        new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
        first = np.flatnonzero(new_anchor | np.concatenate(([True], segment[1:] != segment[:-1])))
        whole = np.flatnonzero(doc > np.repeat(doc[first], np.diff(first, append=len(doc))))
        group = np.flatnonzero(new_anchor[first])
        differ = np.minimum.reduceat(doc[first], group) != np.maximum.reduceat(doc[first], group)
        part = first[np.repeat(differ, np.diff(group, append=len(first)))]
        # The last anchor may go on in the next batch.  Once its holders differ, two of them
        # are enough to tell; they are then passed on twice, which does no harm.  Until then
        # they are segments of one document.
        last = first[group[-1] :]
        if differ[-1]:
            last = np.concatenate((last[doc[last] != doc[last[-1]]][:1], last[-1:]))
        held = [x[last] for x in (anchor, segment, doc)]
        columns = [doc[np.concatenate((whole, part))], np.concatenate((segment[whole], segment[part] & ~np.int64(1)))]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "segment"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that may share runs, with the places that hold them."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
    for batch in batches:
        out = []
        for text, doc, version, repeated in zip(batch["text"], batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["segments"]):
            data = text.as_py().encode()
            anchor, segment, begin, end = _segments(data)
            chosen = np.isin(segment & ~WHOLE, repeated.values.to_numpy().view(np.uint64))
            places: dict[tuple[int, bytes], list[int]] = {}
            for name, a, b in zip(anchor[chosen].view(np.int64).tolist(), begin[chosen].tolist(), end[chosen].tolist()):
                places.setdefault((name, data[a:b]), []).append(a)
            out += [(name, doc, version, starts, cut) for (name, cut), starts in places.items()]
        columns = zip(*out) if out else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip(columns, kinds)], ["anchor", "doc_id", "version", "starts", "bytes"]
        )


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments sorted by (anchor, doc_id), the spans that an earlier document holds."""
    seen = (None, np.zeros(0, np.uint64), np.zeros(0, np.int64))  # last anchor, its runs and their first documents
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, docs, versions = (batch[c].to_numpy() for c in ("anchor", "doc_id", "version"))
        lengths = np.array([len(x) for x in batch["bytes"].to_pylist()])
        names = _names(b"".join(batch["bytes"].to_pylist()), LENGTH)
        runs = lengths - LENGTH + 1
        segment = np.repeat(np.arange(len(runs)), runs)
        inside = np.arange(len(segment)) - np.repeat(np.cumsum(runs) - runs, runs)
        names = names[np.repeat(np.cumsum(lengths) - lengths, runs) + inside]
        known = seen[1:] if seen[0] == anchors[0] else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        every, owner = np.concatenate((known[0], names)), np.concatenate((known[1], docs[segment]))
        distinct, first, back = np.unique(every, return_index=True, return_inverse=True)
        earlier = (owner[first][back] < owner)[len(known[0]) :]
        last = np.concatenate((np.full(len(known[0]), anchors[0]), anchors[segment]))[first] == anchors[-1]
        seen = (anchors[-1], distinct[last], owner[first][last])
        hit = np.flatnonzero(earlier)
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (segment[hit[1:]] != segment[hit[:-1]])
        begin, stop = hit[new], hit[np.concatenate((np.flatnonzero(new)[1:], [len(hit)])).astype(int) - 1] if len(hit) else hit
        # Every place that holds the segment loses the same part of it.
        starts, times = batch["starts"].flatten().to_numpy(), batch["starts"].value_lengths().to_numpy()
        where = segment[begin]
        each = np.repeat(np.arange(len(where)), times[where])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(times[where]) - times[where], times[where])
        place = starts[(np.cumsum(times) - times)[where][each] + nth]
        columns = [docs[where][each], versions[where][each], place + inside[begin][each], place + inside[stop][each] + LENGTH]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "version", "begin", "end"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, ...) with `removed`: the repeated spans of bytes, merged and in order."""
    known = docs.where("doc_id IS NOT NULL")
    texts = known.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = (
        texts.mapInArrow(_name_segments, "anchor long, segment long, doc_id long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "segment", "doc_id")
        .mapInArrow(_repeated_segments, "doc_id long, segment long")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("segment").alias("_segments"))
    )
    # All joins take `known` by doc_id, so its texts are shuffled once.  Rows that share an
    # id are told apart by a hash of their text.
    version = F.hash("text")
    marked = known.join(repeated, F.col("doc_id") == F.col("_id"), "left")
    spans = (
        marked.where(F.exists("_segments", lambda s: s.bitwiseAND(1) == 0))
        .select(F.col("_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), version.alias("version"), F.col("_segments").alias("segments"))
        .mapInArrow(_cut_segments, "anchor long, doc_id long, version int, starts array<long>, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_repeated_runs, "doc_id long, version int, begin long, end long")
    )
    found = spans.groupBy(F.col("doc_id").alias("_found")).agg(F.collect_set(F.struct("begin", "end", "version")).alias("_spans"))
    mine = F.filter("_spans", lambda s: s["version"] == version)
    merged = marked.join(found, F.col("doc_id") == F.col("_found"), "left").withColumn(
        "removed", _removed("text", "_segments", F.transform(mine, lambda s: s["begin"]), F.transform(mine, lambda s: s["end"]))
    )
    nothing = docs.where("doc_id IS NULL").withColumn("removed", F.array().cast(SPANS))
    columns = [c for c in docs.columns if c != "removed"]
    return merged.select(*columns, "removed").unionByName(nothing.select(*columns, "removed"))


@F.arrow_udf(SPANS)
def _removed(texts: pa.Array, repeated: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    """Segments held by earlier documents and other repeated spans, merged and in order."""
    sizes, starts, stops = [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, names, begin, end in zip(texts, repeated, begins, ends):
        begin, end = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in (begin, end))
        if names.is_valid:
            _, segment, a, b = _segments(text.as_py().encode())
            gone = np.isin(segment, names.values.to_numpy().view(np.uint64))
            begin, end = np.concatenate((begin, a[gone])), np.concatenate((end, b[gone]))
        order = np.argsort(begin)
        begin, end = begin[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1]))[: len(begin)])
        starts.append(begin[new])
        stops.append(end[np.append(new[1:], len(end))[: len(new)] - 1])
        sizes.append(len(new))
    spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (starts, stops)], ["begin", "end"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), spans)


@F.arrow_udf(BinaryType())
def _kept_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts, removed):
        data, at, parts = (text.as_py() or "").encode(), 0, []
        for span in spans.as_py():
            parts.append(data[at : span["begin"]])
            at = span["end"]
        out.append(b"".join([*parts, data[at:]]))
    return pa.array(out, pa.binary())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with `removed` (spans of bytes) and `kept`, the bytes that remain."""
    return find_repeats(docs).withColumn("kept", _kept_bytes("text", "removed"))


def repeat_report(docs: DataFrame) -> DataFrame:
    cut = remove_repeats(docs.select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with what it loses to passages of earlier documents."""
    return repeat_report(read_table(spark, sf_dir, "documents"))
