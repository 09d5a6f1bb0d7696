"""Conversation repair against a search over all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pointwatch.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")


def marked(turns):
    """The first fault of each turn and the number of illegal neighbours, by the definitions."""
    seen, faults = set(), []
    for role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append(
            "blank" if not bare else "duplicate" if (role or "", text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        )
        seen.add((role or "", text))
    initials = [(role or "?")[:1] or "?" for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return faults, illegal


def by_search(turns):
    """(cost, audit, repaired lines) over every combination of edits with up to two insertions a gap."""
    faults, _ = marked(turns)
    gaps = ["", "u", "a", "ua", "au"]
    choices = []
    for (role, text), fault in zip(turns, faults):
        ways = [(4, "D", "", None)]
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            ways += [(more, "K", (role or "?")[:1] or "?", f"{role}:{text}")]
            ways += [(3 + more, "R", r[0], f"{r}:{text}") for r in ("user", "assistant")]
        choices.append(ways)
    best = None
    for edits in itertools.product(*choices):
        for extra in itertools.product(gaps, repeat=len(turns) + 1):
            roles, audit, cost, lines = "", "", 0, []
            for gap, edit in zip(extra, [*edits, None]):
                roles, audit, cost = roles + gap, audit + "I" * len(gap), cost + 3 * len(gap)
                lines += [{"u": "user:", "a": "assistant:"}[g] for g in gap]
                if edit:
                    roles, audit, cost = roles + edit[2], audit + edit[1], cost + edit[0]
                    lines += [edit[3]] if edit[3] is not None else []
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    return best


def made_up_conversations():
    pick = random.Random(11)
    roles = ["user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "Why not", " ", None, "No!\n", "Yes."]
    out = {n: [(pick.choice(roles[: 3 + n % 4]), pick.choice(texts)) for _ in range(n % 4)] for n in range(1, 60)}
    return {n: turns for n, turns in out.items() if turns}


def report(spark, rows, ids, folder):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in cr.repair_report(turns.repartition(5), conversations, str(folder)).collect()}


def test_matches_a_search_over_all_edits(spark, tmp_path):
    conversations = made_up_conversations()
    rows = [(n, k * 2, role, text, "x") for n, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    got = report(spark, rows, [*conversations, 99], tmp_path / "run")
    for n, turns in conversations.items():
        faults, illegal = marked(turns)
        cost, audit, lines = by_search(turns)
        r = got[n]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == illegal and r.gaps == len(turns) - 1
    assert tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_any_split_gives_the_same_cell():
    pick = random.Random(2)
    for _ in range(200):
        codes = "".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randrange(2, 12)))
        whole = cr.parse(codes)
        for k in range(1, len(codes)):
            assert cr._join(cr.parse(codes[:k]), cr.parse(codes[k:])) == whole


def test_long_conversation_is_parsed_in_parts(spark, tmp_path, monkeypatch):
    """One conversation over many blocks, with turns without a number and a number that many turns share."""
    rows = [(1, k, ("user", "assistant")[k % 2], f"Line {k}.", None) for k in range(5000) if k not in (2000, 3001)]
    rows += [(1, None, "system", "Be kind.", None)] + [(1, 1500, "user", f"Again {k}.", None) for k in range(1300)]
    rows += [(None, 1, "user", "Hi.", None), (None, 2, "assistant", "Hi.", None)]
    got = report(spark, rows, [1, None], tmp_path / "run")
    r = got[1]
    assert r.gaps == 2 and r.blank == r.duplicate == r.truncated == 0
    assert len(r.audit.replace("I", "")) == len(rows) - 2 and r.audit[0] == "K"
    # 1,300 user turns more in a row: an answer for each costs less than deleting or pairing them.
    assert r.cost == 3 * r.audit.count("I") + 3 * r.audit.count("R") + 4 * r.audit.count("D")
    assert (got[None].cost, got[None].audit) == (0, "KK")


def test_empty_table(spark, tmp_path):
    assert report(spark, [], [], tmp_path / "run") == {}
