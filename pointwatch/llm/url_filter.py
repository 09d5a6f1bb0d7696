"""Allow or block web addresses: listed rules first, mined association rules for the rest.

A listed rule names a host (with all its subdomains) and the beginning of a path; the
longest rule that fits decides.  Every other address is judged by rules that FP-growth
mines from labelled addresses: combinations of host labels and path segments that go
with blocking often enough (`MIN_SUPPORT`) and surely enough (`MIN_CONFIDENCE`).  A
combination that adds nothing to a shorter one is pruned.  Tokens that only ever occur
together, like the segments of one address labelled twice, are mined as one and stand for
each other; their combinations would double with every token.  The mined rules are kept as
an inverted index from token to rule, and a rule fires when all its tokens are met.
Addresses with the same tokens are judged once.

Null addresses and those without `://` have an empty host and path and are allowed.
Other columns pass through; existing columns with an output's name are replaced.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.llm.tables import read_table

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 2  # labelled addresses, however many there are
MIN_CONFIDENCE = 0.6
BROADCAST_RULES = 200_000  # index rows

# Listed rules: (verdict, host, beginning of the path).
LISTED = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LABEL = "blocked"  # tokens carry a prefix, so none reads like this


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """`urls` with the lower-cased `host` and the `path` of each address."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce(F.col(url), F.lit(""))
    return urls.withColumns(
        {"host": F.translate(F.regexp_extract(text, _PARTS, 1), upper, lower), "path": F.regexp_extract(text, _PARTS, 2)}
    )


def listed_rule(rules: list[tuple[str, str, str]] = LISTED) -> tuple[Column, Column]:
    """The longest fitting rule of each (host, path), and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _tokens() -> Column:
    """Host labels and the path segments that are not plain numbers, each once, in order."""
    labels = F.regexp_extract_all("host", F.lit(r"[^.]+"), F.lit(0))
    segments = F.regexp_extract_all("path", F.lit(r"[^/]*[^/0-9][^/]*"), F.lit(0))
    return F.array_sort(
        F.array_distinct(F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)), F.transform(segments, lambda x: F.concat(F.lit("path:"), x))))
    )


def mine_rules(labelled: DataFrame, support: int = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with blocking, from addresses (host, path, blocked).

    Returns tokens, confidence and members: for each token, those that stand for it.
    """
    addresses = labelled.select(_tokens().alias("tokens"), "blocked")
    # Tokens of the same addresses agree in their number and in the sum of the addresses' hashes.
    places = addresses.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(38,0)").alias("address"))
    sets = places.groupBy("token").agg(F.count("*").alias("n"), F.sum("address").alias("of")).where(F.col("n") >= support)
    together = sets.groupBy("n", "of").agg(F.sort_array(F.collect_list("token")).alias("members"))
    together = together.select(F.col("members")[0].alias("token"), "members")
    reduced = (
        addresses.select("tokens", F.explode("tokens").alias("token")).distinct().join(together.select("token"), "token")
        .groupBy("tokens").agg(F.collect_list("token").alias("items"))
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    baskets = addresses.join(reduced, "tokens", "left").select(
        F.when(F.col("blocked"), F.array_append(items, F.lit(_LABEL))).otherwise(items).alias("items")
    )
    rows = baskets.count()
    # FP-growth takes a share and rounds its count up: half an address less hits `support` exactly.
    share = min(1.0, (support - 0.5) / max(1, rows))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=confidence).fit(baskets.where(F.lit(rows >= support)))
    found = model.associationRules.where(F.array_contains("consequent", _LABEL)).select(
        F.array_sort("antecedent").alias("tokens"), "confidence"
    )
    # A longer rule stays only if it is surer than every shorter rule that it contains.
    short = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("known"), F.explode("tokens").alias("token"))
    covered = (
        found.withColumn("token", F.explode("tokens"))
        .join(short, "token")
        .where((F.size("part") < F.size("tokens")) & (F.col("known") >= F.col("confidence")))
        .where(F.size(F.array_except("part", "tokens")) == 0)
        .select("tokens")
        .distinct()
    )
    kept = found.join(covered, "tokens", "left_anti")
    slots = kept.select("tokens", "confidence", F.explode("tokens").alias("token")).join(together, "token")
    return slots.groupBy("tokens", "confidence").agg(F.collect_list("members").alias("members"))


def judge(urls: DataFrame, mined: DataFrame, rules: list[tuple[str, str, str]] = LISTED, url: str = "url") -> DataFrame:
    """`urls` with host, path, the listed rule that decided (or null) and the verdict."""
    parts = with_parts(urls, url).withColumn("_tokens", _tokens())
    slots = mined.select(F.col("tokens").alias("rule_tokens"), F.posexplode("members").alias("slot", "any"))
    index = slots.select("rule_tokens", "slot", F.explode("any").alias("token"))
    if index.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    blocked = (
        parts.select("_tokens")
        .distinct()
        .select("_tokens", F.explode("_tokens").alias("token"))
        .join(index, "token")
        .groupBy("_tokens", "rule_tokens")
        .agg(F.count_distinct("slot").alias("met"))
        .where(F.col("met") == F.size("rule_tokens"))
        .select("_tokens", F.lit(True).alias("_blocked"))
        .distinct()
    )
    rule, verdict = listed_rule(rules)
    mined_verdict = F.when(F.col("_blocked"), BLOCK).otherwise(ALLOW)
    return (
        parts.join(blocked, "_tokens", "left")
        .withColumns({"rule": rule, "verdict": F.coalesce(verdict, mined_verdict)})
        .drop("_tokens", "_blocked")
    )


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Addresses whose document, the first number in the path, is labelled.

    Poor or toxic documents count as blocked.
    """
    known = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")).where("blocked IS NOT NULL")
    numbered = with_parts(pages.select("url")).withColumn("doc_id", F.expr(r"try_cast(regexp_extract(path, '/([0-9]+)', 1) AS long)"))
    return numbered.join(known, "doc_id").select("host", "path", "blocked")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address with its verdict."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    mined = mine_rules(labelled_pages(pages, read_table(spark, sf_dir, "labels")))
    return judge(pages, mined).select("page_id", "host", "path", "rule", "verdict")
