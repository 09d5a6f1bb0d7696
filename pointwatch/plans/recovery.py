"""Recover offence codes that were mistyped or left out, so the violation gets its points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.plans.feeds import SCORED_VIOLATIONS_SQL, scored_violations
from pointwatch.sources import tables


def plain_code(code: Column | str) -> Column:
    """Only A-Z and 0-9, upper case, with the letter O read as the digit 0; null when nothing is left."""
    c = F.col(code) if isinstance(code, str) else code
    kept = F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")
    return F.nullif(F.translate(kept, "O", "0"), F.lit(""))


def _plain_text(text: str) -> Column:
    return F.nullif(F.upper(F.trim(F.col(text))), F.lit(""))


def _entries_by(schedule: DataFrame, key: Column) -> DataFrame:
    """Per `_key`: the number of schedule codes with it (`_n`) and one of them (`_found`)."""
    return schedule.select(key.alias("_key"), "violation_code", "points").distinct().groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct("violation_code", "points")).alias("_found")
    ).filter(F.col("_key").isNotNull())


def recover_codes(violations: DataFrame, schedule: DataFrame) -> DataFrame:
    """`violations` whose code can be told, with recovered_code, points and source ('code' or 'text').

    First the codes are compared without case, punctuation or the O / 0 mix-up.  Where no
    single code fits, the longest schedule description that the keyed text begins with
    decides.  When several codes fit equally nothing is recovered.  Texts are cut to
    the lengths that descriptions have and matched by equality, so the work is one hash
    join however long the schedule is.
    """
    by_code = _entries_by(schedule, plain_code("violation_code")).filter("_n = 1").select("_key", F.col("_found").alias("_by_code"))
    coded = violations.withColumn("_key", plain_code("violation_code")).join(by_code, "_key", "left").drop("_key")
    found = coded.filter(F.col("_by_code").isNotNull()).select(
        *violations.columns, "_by_code", F.lit("code").alias("source")
    )
    described = _entries_by(schedule, _plain_text("description"))
    # One length per schedule row at most: the schedule is a lookup that does not grow.
    lengths = [r[0] for r in described.select(F.length("_key")).distinct().collect()]
    text = _plain_text("violation_text")
    starts = F.array(*[F.when(F.length(text) >= n, F.substring(text, 1, n)) for n in sorted(lengths)])
    others = coded.filter(F.col("_by_code").isNull()).drop("_by_code")
    longest = (
        others.withColumn("_key", F.explode(starts)).join(described, "_key")
        .groupBy("violation_id").agg(F.max_by(F.struct("_n", "_found"), F.length("_key")).alias("_best"))
        .filter("_best._n = 1").select("violation_id", F.col("_best._found").alias("_by_code"))
    )
    told = others.join(longest, "violation_id").select(*violations.columns, "_by_code", F.lit("text").alias("source"))
    return found.unionByName(told).select(
        *[c for c in violations.columns if c != "points"],
        F.col("_by_code.violation_code").alias("recovered_code"), F.col("_by_code.points").alias("points"), "source",
    )


def recover_offence_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged violations whose code the schedule lacks but whose offence can still be told."""
    unmatched = scored_violations(spark, data_dir).filter(~F.col("is_matched")).select(
        "violation_id", "license_id", "violation_date", "violation_code", "violation_text"
    )
    return recover_codes(unmatched, tables.point_schedule(spark, data_dir)).select(
        "violation_id", "license_id", "violation_date", "recovered_code", "points", "source"
    )


_PLAIN_CODE_SQL = "nullif(replace(regexp_replace(upper({0}), '[^A-Z0-9]', '', 'g'), 'O', '0'), '')"

RECOVER_OFFENCE_CODES_SQL = f"""WITH {SCORED_VIOLATIONS_SQL},
unmatched AS (SELECT *, {_PLAIN_CODE_SQL.format('violation_code')} AS plain FROM scored_violations WHERE NOT is_matched),
codes AS (SELECT *, {_PLAIN_CODE_SQL.format('violation_code')} AS plain, nullif(upper(trim(description)), '') AS text
          FROM point_schedule),
by_code AS (
  SELECT u.violation_id, min(c.violation_code) AS recovered_code, min(c.points) AS points
  FROM unmatched u JOIN codes c ON c.plain = u.plain GROUP BY u.violation_id HAVING count(DISTINCT c.violation_code) = 1),
by_text AS (
  SELECT violation_id, min(code) AS recovered_code, min(points) AS points
  FROM (SELECT u.violation_id, c.violation_code AS code, c.points,
               rank() OVER (PARTITION BY u.violation_id ORDER BY length(c.text) DESC) AS r
        FROM unmatched u JOIN codes c ON starts_with(upper(trim(u.violation_text)), c.text)
        WHERE u.violation_id NOT IN (SELECT violation_id FROM by_code))
  WHERE r = 1 GROUP BY violation_id HAVING count(DISTINCT code) = 1)
SELECT u.violation_id, u.license_id, u.violation_date, f.recovered_code, f.points, f.source
FROM unmatched u JOIN (SELECT *, 'code' AS source FROM by_code UNION ALL SELECT *, 'text' FROM by_text) f USING (violation_id)"""
