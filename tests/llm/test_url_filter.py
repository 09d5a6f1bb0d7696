import re

from pointwatch.llm import url_filter
from tests.support import sf_dir


def parts(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    return (re.sub("[A-Z]", lambda m: m.group().lower(), found[1]), found[2]) if found else ("", "")


def listed(host, path):
    fits = [(h + p, v) for v, h, p in url_filter.LISTED if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fits, key=lambda x: len(x[0]), default=(None, None))


def test_pages_follow_the_listed_rules(spark):
    folder = sf_dir("0.1")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = url_filter.page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rule, verdict = listed(*parts(urls[r.page_id]))
        assert (r.host, r.path) == parts(urls[r.page_id]) and r.rule == rule
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_mined_rules_decide_the_rest(spark):
    # Made-up addresses: one host blocked in one language, one blocked throughout.
    rows = [(f"host{h}.net", f"/{lang}/{i}", h == 1 or (h == 2 and lang == "xx")) for h in range(4) for lang in ("xx", "yy") for i in range(20)]
    mined = url_filter.mine_rules(spark.createDataFrame(rows, "host string, path string, blocked boolean"), 2, 0.9)
    assert {tuple(r.tokens) for r in mined.collect()} == {("host:host1",), ("host:host2", "path:xx")}
    urls = ["http://HOST1.net/yy/7", "http://host2.net/xx/7?q", "http://host2.net/yy/7", "http://host2.net/yy/7", None, "nothing", "a://", "x://org", "x://org/"]
    docs = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(docs, mined).collect()}
    assert [out[i][3] for i in range(9)] == ["block", "block", *["allow"] * 7]
    assert out[4] == out[5] == out[6] == ("", "", None, "allow") and out[7][2] is None and out[8][2] == "org/"
    assert url_filter.judge(docs.limit(0), mined).count() == 0
    assert url_filter.judge(docs, url_filter.mine_rules(spark.createDataFrame(rows[:0], "host string, path string, blocked boolean"))).count() == 9


def test_a_small_host_is_blocked_whatever_the_input_size(spark):
    # Made-up addresses: one small host blocked throughout beside large ones that aren't.
    small = [("small.net", f"/{i}", True) for i in range(3)] + [("single.net", "/1", True)]
    for others in (10, 4000):
        rows = small + [(f"host{i % 5}.net", f"/{i}", False) for i in range(others)]
        mined = url_filter.mine_rules(spark.createDataFrame(rows, "host string, path string, blocked boolean"))
        assert [r.tokens for r in mined.collect()] == [["host:small"]]


def test_addresses_labelled_again_with_many_segments(spark):
    """Thirty shared segments make one item, and any of them stands for the others.  The addresses are made up."""
    long = "/" + "/".join(f"part{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(30))
    rows = [("bad.net", long, True)] * 2 + [("bad.net", long + "/more", True), *[("good.net", f"/other/one{c}", False) for c in "abcd"]]
    mined = url_filter.mine_rules(spark.createDataFrame(rows, "host string, path string, blocked boolean"))
    assert [(r.tokens, len(r.members[0])) for r in mined.collect()] == [(["host:bad"], 31)]
    urls = spark.createDataFrame([(1, "http://new.net/partc"), (2, "http://bad.net/"), (3, "http://new.net/other")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge(urls, mined).collect()} == {1: "block", 2: "block", 3: "allow"}
