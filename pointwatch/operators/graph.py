"""Connected components of an undirected graph held as an edge DataFrame.

The edges are rewired until every component is a star around its smallest node.  Each
round first hangs every node's larger neighbours on the smallest node it knows, then
does the same with the smaller ones.  Distances shrink by about half a round, whatever
order the ids of a chain come in, and the number of edges never grows.  Each round is
checkpointed to the session's checkpoint folder, which keeps the lineage short and
lets the job survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    passed_on = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed_on.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node that appears in an edge; component = min node id."""
    known = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    pairs = known.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct().checkpoint()
    loops = pairs.where("a = b").select("a")
    stars = pairs.where("a <> b")
    for _ in range(max_rounds):
        # Done when each node hangs on one other, which itself hangs on none.
        inner = stars.select(F.col("b").alias("a")).distinct().join(stars, "a", "left_semi").limit(1)
        twice = stars.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").limit(1)
        if inner.unionByName(twice).isEmpty():
            nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
            alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
            alone = alone.join(nodes.unionByName(centres), "node", "left_anti")
            return nodes.unionByName(centres.distinct()).unionByName(alone)
        stars = _hang_smaller(_hang_larger(stars)).checkpoint()
    raise RuntimeError(f"the components are not settled after {max_rounds} rounds")
