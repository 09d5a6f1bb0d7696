"""Repair the turn order of conversations by weighted interval parsing.

A conversation is sound when its roles are an optional system turn and then user and
assistant in turns, with an answer to every question: `(s?(ua)+)?` by initials, so nothing
at all is sound too.  Turns are kept (cost 0), given the role user or assistant (3) or
deleted (4); user and assistant turns without text may be inserted anywhere (3).  Blank
turns and repeated ones must go.  A cut-off turn that stays costs 3 more.

The repair grammar is in Chomsky normal form.  A nonterminal stands for "from state p to
state q" of the sound order, so p-q is p-r and r-q for any r, and every turn gives the
nonterminals that its edits allow, each closed under insertions before it.  A cell keeps,
per nonterminal, the cheapest edits of its span: (cost, audit), where the audit is their
initials K, R, D and I, and ties go to the first in ASCII order.  Cells are combined
bottom-up by span length.  Every split of a span gives the same cell because the order is
regular, so one split a span is enough, and the spans of one conversation may be parsed in
different tasks: `BLOCK` turn numbers make one span.

An insertion always belongs to the turn behind it, or to the end of the conversation.  Two
audits of a span then never begin with one another, which makes the first of the joined
audits the join of the first ones.

Turns are ordered by number, nulls first, then by role and a hash of role and text.  Null
texts are blank, null roles no role.  Conversations without an id form one.  Turns may
have other columns; results have only their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointwatch.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 1024  # turn numbers in one span of the first step
PART = 1024  # turns parsed at a time
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
INITIALS = "sua"
FAULTS = ("", "truncated", "blank", "duplicate")

# States: start, after system, after user, after assistant.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND = (0, 3)
Cell = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                known = out.get((p, q))
                if known is None or cost + more <= known[0]:
                    way = cost + more, audit + rest
                    out[p, q] = way if known is None else min(known, way)
    return out


def _insertions() -> Cell:
    """Inserted turns only; two steps reach every state that insertions can reach."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    one = cell | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    return _join(one, one)


INSERTED = _insertions()
END = _join(INSERTED, {(q, q): (0, "$") for q in SOUND})  # `$` comes before all letters


@lru_cache(maxsize=None)
def _turn(code: str) -> Cell:
    """The cell of one turn; `code` is one of 16 letters for initial and fault."""
    initial, fault = (*INITIALS, "")[(ord(code) - 97) // 4], FAULTS[(ord(code) - 97) % 4]
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        more = CUT_OFF if fault == "truncated" else 0
        for (p, role), q in STEPS.items():
            if role == initial:
                cell[p, q] = more, "K"
            elif role != "s":
                cell[p, q] = REROLE + more, "R"
    return _join(INSERTED, cell)


@lru_cache(maxsize=1 << 16)
def parse(codes: str) -> Cell:
    """The cell of a span of turns, from the shortest spans up; short conversations repeat often."""
    cells = [_turn(c) for c in codes]
    while len(cells) > 1:
        pairs = [_join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else {(p, p): (0, "") for p in range(4)}


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    whole = _join(cell, END)
    cost, audit = min(whole[0, q] for q in SOUND if (0, q) in whole)
    return cost, audit[:-1]


def _is_illegal(one: str, two: str) -> bool:
    a, b = ((*INITIALS, "?")[(ord(c) - 97) // 4] for c in (one, two))
    return a + b not in ("su", "ua", "au")


def mark_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest and the turn's `code`: its role's initial and its first fault."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    light = turns.select(
        "conv_id", "turn", "role", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        (trimmed == "").alias("_blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("_cut"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("_blank"), 2).when(F.col("_seen"), 3).when(F.col("_cut"), 1).otherwise(0)
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    return light.withColumn("_seen", seen).select(
        "conv_id", "turn", "role", "digest", F.char(97 + initial * 4 + fault).alias("code")
    )


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns sorted by conversation and number, the parsed spans of up to `PART` turns."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("block", pa.int64()), ("part", pa.int64()), ("numbers", pa.int64()),
        ("least", pa.int64()), ("most", pa.int64()), ("codes", pa.string()),
        ("states", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string())),
    ])

    def span(key, part, numbers, codes):
        known = [n for n in numbers if n is not None]
        cell = parse("".join(codes))
        costs, audits = zip(*cell.values())
        ends = min(known, default=None), max(known, default=None)
        return *key, part, len(known), *ends, "".join(codes), [p * 4 + q for p, q in cell], costs, audits

    key, part, numbers, codes, last = None, 0, [], [], None
    for batch in batches:
        out = []
        for conv, block, turn, code in zip(*(batch[c].to_pylist() for c in ("conv_id", "block", "turn", "code"))):
            if key != (conv, block) or len(codes) == PART:
                if codes:
                    out.append(span(key, part, numbers, codes))
                part = part + 1 if key == (conv, block) else 0
                if key != (conv, block):
                    last = None
                key, numbers, codes = (conv, block), [], []
            if turn != last:
                numbers.append(turn)
            last = turn
            codes.append(code)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)
    if codes:
        out = [span(key, part, numbers, codes)]
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From spans sorted by conversation and place, one row per conversation."""
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    types = [pa.int64()] * 7 + [pa.string()]

    def row(conv, cell, counts, least, most, numbers, illegal):
        gaps = 0 if least is None else most - least + 1 - numbers
        return conv, gaps, *(counts[f] for f in ("blank", "duplicate", "truncated")), illegal, *cheapest(cell)

    def records(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], list(names))

    started, conv = False, None
    for batch in batches:
        out = []
        for s in batch.to_pylist():
            codes = s["codes"]
            cell = {divmod(x, 4): (c, a) for x, c, a in zip(s["states"], s["costs"], s["audits"])}
            if not started or s["conv_id"] != conv:
                if started:
                    out.append(row(conv, total, counts, least, most, numbers, illegal))
                started, conv, total, before = True, s["conv_id"], cell, ""
                counts, least, most, numbers, illegal = dict.fromkeys(FAULTS, 0), None, None, 0, 0
            else:
                total = _join(total, cell)
            for c in codes:
                counts[FAULTS[(ord(c) - 97) % 4]] += 1
            illegal += sum(map(_is_illegal, before + codes, (before + codes)[1:]))
            before = codes[-1]
            if s["least"] is not None:
                least, most = s["least"] if least is None else least, s["most"]
            numbers += s["numbers"]
        if out:
            yield records(out)
    if started:
        yield records([row(conv, total, counts, least, most, numbers, illegal)])


def diagnose(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps, blank, duplicate, truncated, illegal, cost and audit.

    `gaps` counts the turn numbers missing between the first and the last, `illegal` the
    neighbours whose roles may not follow one another.
    """
    marked = mark_turns(turns).withColumn("block", F.floor(F.col("turn") / BLOCK))
    spans = marked.repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", "turn", "role", "digest"
    ).mapInArrow(
        _spans, "conv_id long, block long, part long, numbers long, least long, most long, codes string, "
        "states array<int>, costs array<long>, audits array<string>",
    )
    return spans.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part").mapInArrow(
        _whole, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's audit and then its turns in order, the turns after the edits."""
    follows = {"s": "user", "u": "assistant", "a": "user", "": "user"}
    conv, audit, at, before, place = None, "", 0, "", 0

    def insert():
        """The insertions that come next in the audit."""
        nonlocal at, before, place
        while audit[at : at + 1] == "I":
            role = follows[before]
            yield conv, place, "I", role, ""
            at, before, place = at + 1, role[0], place + 1

    def records(rows):
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["conv_id", "place", "edit", "role", "text"])

    for batch in batches:
        out = []
        for new, edits, number, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "is_turn", "role", "text"))):
            if not number:
                out += insert()
                conv, audit, at, before, place = new, edits, 0, "", 0
                continue
            out += insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = role if edit == "K" else follows[before]
                out.append((conv, place, edit, role, text))
                before, place = role[0], place + 1
        yield records(out)
    yield records(list(insert()))


def repair(turns: DataFrame, found: DataFrame) -> DataFrame:
    """conv_id, place, edit, role, text: the repaired turns, by the audits that `diagnose` found.

    The turns of a conversation come together and in order within one partition.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(
        "conv_id", F.lit(True).alias("is_turn"), "turn", "role", digest.alias("digest"), "text"
    ).unionByName(found.select("conv_id", F.lit(False).alias("is_turn"), "audit"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest").mapInArrow(
        _edited, "conv_id long, place long, edit string, role string, text string"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per conversation over `role:text` lines, without holding its text."""
    conv, sha = None, None
    done: list[tuple] = []
    for batch in batches:
        for new, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if sha:
                    done.append((conv, sha.hexdigest()))
                conv, sha = new, hashlib.sha256()
            sha.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])
        done = []
    if sha:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([sha.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame, folder: str) -> DataFrame:
    """What `diagnose` finds for every id in `conversations`, with a digest of the repaired turns.

    Conversations without turns have zeros, an empty audit and the digest of no text.
    `folder` is a new shared folder for the diagnoses.
    """
    found = materialize(diagnose(turns), f"{folder}/diagnoses")
    digests = repair(turns, found).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    both = ids.join(found, F.col("_id").eqNullSafe(found["conv_id"]), "left").drop("conv_id")
    whole = both.join(digests, F.col("_id").eqNullSafe(digests["conv_id"]), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return whole.select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
