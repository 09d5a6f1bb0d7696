"""Publish the records behind the lists without saying whose they are."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pointwatch.functions.text import clean_key
from pointwatch.plans.feeds import merged_tickets, scored_violations
from pointwatch.session import job_dir, materialize
from pointwatch.sources import tables


def pseudonym(secret: bytes, *parts: Column | str) -> Column:
    """A key of `parts` that only holders of `secret` can compute: HMAC-SHA256 in hexadecimal.

    The lengths of the parts are part of what is hashed, so no two subjects share a text.
    The key is computed in Python because a built-in expression would carry the secret as
    a literal, which Spark writes in clear into plans and event logs.  Each distinct
    subject of a batch is hashed once.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")

    @pandas_udf("string")
    def keyed(subjects: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(subjects)
        keys = [hmac.new(secret, s.encode("utf-8"), hashlib.sha256).hexdigest() for s in distinct]
        return pd.Series([keys[c] if c >= 0 else None for c in codes], dtype=object)

    columns = [F.col(p) if isinstance(p, str) else p for p in parts]
    return keyed(F.concat(*[piece for c in columns for piece in (F.length(c).cast("string"), F.lit(":"), c)]))


def build_release(scored: DataFrame, tickets: DataFrame, sites: DataFrame, secret: bytes) -> DataFrame:
    """kind, subject_key, record_date, weight, county of every violation and ticket.

    Keys of licences and plates never meet, since the kind is hashed as well.
    """
    people = scored.select(
        F.lit("driver").alias("kind"), pseudonym(secret, F.lit("driver"), "license_id").alias("subject_key"),
        F.col("violation_date").alias("record_date"), F.col("points").cast("int").alias("weight"), "county",
    )
    places = sites.select(clean_key("camera_id").alias("camera_id"), clean_key("county").alias("county"))
    vehicles = tickets.join(places.dropDuplicates(["camera_id"]), "camera_id", "left").select(
        F.lit("plate").alias("kind"), pseudonym(secret, F.lit("plate"), "plate_state", "plate").alias("subject_key"),
        F.col("issue_date").alias("record_date"), F.lit(1).alias("weight"), "county",
    )
    return people.unionByName(vehicles)


def pseudonymised_release(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """All merged records under pseudonyms, so that rules can be tried without personal data.

    The same secret gives the same keys in every release.  Without one, a fresh secret is
    drawn and forgotten, and the keys link records of this release only.  The rows are
    written in the order of their keys: the order of the feeds would tell who is who.
    """
    release = build_release(
        scored_violations(spark, data_dir), merged_tickets(spark, data_dir), tables.camera_sites(spark, data_dir),
        secrets.token_bytes(32) if secret is None else secret,
    )
    return materialize(release.orderBy(*release.columns), job_dir(spark, "pseudonymised_release"))
