import hashlib
import itertools
import re

import numpy as np

from pointwatch.llm import secrets
from tests.support import sf_dir

# All credentials here are made up for the tests.


def plain_spans(text):
    """The patterns as stated, without shortcuts."""
    rules = [
        (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 0, 20),
        (r"[0-9a-f]+", 0, 0, 24),
    ]
    found = [(m.start(), k, m.end()) for k, (p, f, g, n) in enumerate(rules) for m in re.finditer(p, text, f) if len(m[g]) >= n]
    return [(secrets.KINDS[k], a, b) for a, k, b in sorted(found)]


def test_documents_keep_all_pattern_finds(spark):
    folder = sf_dir("0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = secrets.document_secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = [f"{k}:{a}:{b}" for k, a, b in plain_spans(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(base) and set(base) <= set(r.spans.split(",")) | {""}


def test_viterbi_and_gradient_agree_with_all_paths():
    rng = np.random.default_rng(4)
    model = secrets.TokenTagger(rng.normal(size=(20, 3)), rng.normal(size=(3, 3)))
    rows = [[1, 2], [3], [4, 5], [6]]

    def score(tags):
        s, last = 0.0, secrets.OUTSIDE
        for r, t in zip(rows, tags):
            s, last = s + model.moves[last, t] + model.weights[r, t].sum(), t
        return s

    paths = list(itertools.product(range(3), repeat=4))
    assert tuple(model.decode(rows)) == max(paths, key=score)
    weight = np.exp([score(p) for p in paths])
    expected = sum(w * np.eye(3)[list(p)] for w, p in zip(weight / weight.sum(), paths))
    by_tag, by_move = model.gradient(rows, [0, 1, 2, 0])
    assert np.allclose(by_tag, np.eye(3)[[0, 1, 2, 0]] - expected) and abs(by_move.sum()) < 1e-9


def test_tagger_learns_new_forms_and_odd_rows(spark):
    rows = [(i, f"some words then token = {i:06d}abcDEF{i * 7919:09d} and on page {i} of it") for i in range(150)]
    model = secrets.train(spark.createDataFrame(rows, "doc_id long, text string"))
    odd = [(1, None), (None, ""), (2, "words only"), (3, "the credential = 004242abcDEF000333444 and"), (3, "page 12 of it"), (4, "9" * 90000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "5 AS secrets")
    out = secrets.find_secrets(docs, model).collect()
    assert [s.kind for r in out if r.text and "credential" in r.text for s in r.secrets] == [secrets.TAGGED]
    assert all(not r.secrets for r in out if not r.text or "page" in r.text or "only" in r.text)
    assert secrets.secret_report(docs.limit(0), secrets.train(docs.limit(0))).count() == 0


def test_secrets_made_of_letters_only(spark):
    model = secrets.train(spark.read.parquet(f"{sf_dir('0.01')}/documents.parquet").select("doc_id", "text"))
    for text, secret in (
        ("Log in, passphrase: CorrectHorse and go on", "CorrectHorse"),
        ("then set pwd = SwordFish for the server", "SwordFish"),
        ("the passcode: sesame opens it", "sesame"),
    ):
        found = secrets.tagged_spans(model, text, secrets.pattern_spans(text))
        assert [text[a:b] for _, a, b in found] == [secret]
    for text in ("My iPhone and the well-known McDonald sign", "The secret is out", "words only"):
        assert secrets.tagged_spans(model, text, []) == []


def test_prose_about_secrets_is_left_alone(spark):
    """Words after a colon are no secrets when they are plain prose."""
    model = secrets.train(spark.read.parquet(f"{sf_dir('0.01')}/documents.parquet").select("doc_id", "text"))
    prose = [
        "A token: the smallest unit of text.", "PIN: none yet", "The secret: you need no secret at all.",
        "Password: not set.", "Our secret = a good night's sleep", "The pass: on foot it takes an hour", "Token: see above",
    ]
    wrong = [text for text in prose if secrets.tagged_spans(model, text, secrets.pattern_spans(text))]
    assert wrong == []


def test_candidates_and_quick_search_match_the_plain_patterns():
    pieces = ["token", "TOKEN ", "İ", "api_key=", "secret", ":", "aB", "a?b", "_", "#x", "é!é", "9", "x" * 24, " ", " ", "\n", "pin:", "Pass: "]
    pick = np.random.default_rng(6)
    form = re.compile(
        r"(?<!\S)(?=\S*[0-9]|\S{24}|\S*[a-z][A-Z]|(?=\S*[^\W_])\S*(?:[#$%&*+/<=>@\\^_|~]|\w[!?:]\w))\S+"
    )
    for _ in range(3000):
        text = "".join(pick.choice(pieces, pick.integers(0, 14)))
        starts, ends, chosen = secrets.candidate_tokens(text)
        assert list(zip(starts[chosen], ends[chosen])) == [m.span() for m in form.finditer(text)]
        for pattern, begins in ((secrets.PATTERNS[0][1], secrets.ASSIGNING), (secrets._ANNOUNCED, secrets.ANNOUNCING)):
            assert [m.span() for m in secrets._matches_at(pattern, text, begins)] == [m.span() for m in pattern.finditer(text)]
