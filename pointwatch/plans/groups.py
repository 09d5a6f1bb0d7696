"""Groups of licences and vehicles linked through ownership and operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.functions.text import clean_key
from pointwatch.operators.graph import connected_components
from pointwatch.sources import tables

# Node ids: licences sort before vehicles, so a component's smallest id is a licence.
LICENCE_PREFIX = "L:"
VEHICLE_PREFIX = "V:"


def ownership_groups(registry: DataFrame) -> DataFrame:
    """member_kind, member, group_id (smallest licence), group_size for every linked node."""
    vehicle = F.concat(F.lit(VEHICLE_PREFIX), F.col("plate_state"), F.lit(":"), F.col("plate"))
    links = registry.select(
        vehicle.alias("v"),
        F.explode(F.array(clean_key("owner_license_id"), clean_key("operator_license_id"))).alias("lic"),
    ).filter(F.col("lic").isNotNull())
    edges = links.select(F.col("v").alias("src"), F.concat(F.lit(LICENCE_PREFIX), "lic").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    out = comps.join(sizes, "component")
    is_lic = F.col("node").startswith(LICENCE_PREFIX)
    return out.select(
        F.when(is_lic, F.lit("licence")).otherwise(F.lit("vehicle")).alias("member_kind"),
        F.expr("substring(node, 3)").alias("member"),
        F.expr("substring(component, 3)").alias("group_id"),
        "group_size",
    )


def driver_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_groups(tables.vehicle_registry(spark, data_dir))


# DuckDB statement: the same components by recursive reachability from every licence.
DRIVER_VEHICLE_GROUPS_SQL = """WITH RECURSIVE
links AS (
  SELECT 'V:' || plate_state || ':' || plate AS v, nullif(upper(trim(owner_license_id)), '') AS lic
  FROM vehicle_registry
  UNION SELECT 'V:' || plate_state || ':' || plate, nullif(upper(trim(operator_license_id)), '')
  FROM vehicle_registry),
e AS (SELECT v AS a, 'L:' || lic AS b FROM links WHERE lic IS NOT NULL
      UNION SELECT 'L:' || lic, v FROM links WHERE lic IS NOT NULL),
reach(start, node) AS (
  SELECT a, a FROM e
  UNION SELECT r.start, e.b FROM reach r JOIN e ON e.a = r.node),
comp AS (SELECT node, min(start) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) AS group_size FROM comp GROUP BY component)
SELECT CASE WHEN node LIKE 'L:%' THEN 'licence' ELSE 'vehicle' END AS member_kind,
       substring(node, 3) AS member, substring(c.component, 3) AS group_id, s.group_size
FROM comp c JOIN sizes s USING (component)"""
