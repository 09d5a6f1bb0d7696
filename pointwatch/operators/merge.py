"""Keep one current version per record id.

The winning version has the highest batch_seq, then the latest received_at, then
the greatest remaining columns in layout order, nulls last.  The selection is a
`row_number() == 1` window, which Spark plans as a partial WindowGroupLimit
before the shuffle: each map task forwards only its best version of every id,
so an id repeated many times costs no more shuffle than one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointwatch.sources.schemas import MERGED_TICKET_COLUMNS, MERGED_VIOLATION_COLUMNS

TICKET_KEY = "ticket_id"
VIOLATION_KEY = "violation_id"


def version_order(columns: list[str], key: str) -> list[Column]:
    """Ordering that puts the winning version first."""
    rest = [c for c in columns if c not in (key, "batch_seq", "received_at")]
    return [
        F.col("batch_seq").desc_nulls_last(),
        F.col("received_at").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in rest],
    ]


def latest_versions(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per `key`: the winning version under `version_order`."""
    w = Window.partitionBy(key).orderBy(*version_order(columns, key))
    return (
        records.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*columns)
    )


def merge_tickets(accepted_tickets: DataFrame) -> DataFrame:
    return latest_versions(accepted_tickets, TICKET_KEY, MERGED_TICKET_COLUMNS)


def merge_violations(accepted_violations: DataFrame) -> DataFrame:
    return latest_versions(accepted_violations, VIOLATION_KEY, MERGED_VIOLATION_COLUMNS)


def upsert(stored: DataFrame, incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Stored table after applying incoming versions: the winner per id across both.

    Applying the same incoming rows twice gives the same table, because the
    winner of a set of versions does not change when a version is repeated.
    Both sides hold hardly any repeats, so rows are sent to their id's partition
    first and sorted only there.  Each stored row is read and sent once.
    """
    both = stored.select(*columns).unionByName(incoming.select(*columns))
    return latest_versions(both.repartition(key), key, columns)


def versions_through_time(
    records: DataFrame, key: str, columns: list[str], known: Column, last: int
) -> DataFrame:
    """`columns`, current_from, current_to: each version of a record and the steps at which it was current.

    `known` numbers the step (0 to `last`) from which a row is known.  At every step the
    current version is the winner among the rows known by then.  Versions that never win
    are left out.  A record is reduced to one row per step before its window, so a row
    that is sent again and again costs nothing there.
    """
    rest = [c for c in columns if c not in (key, "batch_seq", "received_at")]
    version = F.struct("batch_seq", "received_at", *rest)
    best = records.groupBy(key, known.alias("current_from")).agg(F.max(version).alias("_best"))
    in_order = Window.partitionBy(key).orderBy("current_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = best.withColumn("_best", F.max("_best").over(so_far))
    turns = running.withColumn("_before", F.lag("_best").over(in_order)).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("_best"))
    )
    until = F.coalesce(F.lead("current_from").over(in_order) - 1, F.lit(last)).alias("current_to")
    return turns.select(key, "current_from", until, "_best.*").select(*columns, "current_from", "current_to")
