"""Heavy hitters without an exact count of every key: mergeable Misra-Gries summaries.

Each Spark partition keeps at most k counters.  Arrow batches are folded in
one at a time: the batch's value counts are added to the summary, and when the
summary grows past k entries the (k+1)-th largest count is subtracted from all
and non-positive counters are dropped (the merge rule of mergeable summaries,
Agarwal et al., 2012).  Summaries from all partitions are then summed with an
ordinary grouped aggregation.  Every estimate undercounts by at most N/(k+1).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(summary: pd.Series, batch_counts: pd.Series, k: int) -> pd.Series:
    merged = summary.add(batch_counts, fill_value=0) if len(summary) else batch_counts
    if len(merged) > k:
        cut = np.partition(merged.to_numpy(), len(merged) - (k + 1))[len(merged) - (k + 1)]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def misra_gries(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """keys..., est: summed per-partition summaries of at most k counters each."""
    return misra_gries_with_total(df, keys, k).filter(~F.col("_is_total")).drop("_is_total")


def misra_gries_with_total(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """As `misra_gries`, plus one row with `_is_total` true whose est is the row count N.

    The count comes from the same pass over the data as the counters.
    """
    key_fields = [T.StructField(f.name, f.dataType, True) for f in (df.schema[c] for c in keys)]
    out_schema = T.StructType(
        [*key_fields, T.StructField("est", T.LongType()), T.StructField("_is_total", T.BooleanType())]
    )

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            if len(pdf):
                rows += len(pdf)
                counts = pdf.groupby(keys, dropna=False, sort=False).size()
                summary = _fold(summary, counts, k)
        if len(summary):
            res = summary.astype("int64").rename("est").reset_index()
            res["_is_total"] = False
            yield res[[*keys, "est", "_is_total"]]
        total = {c: [None] for c in keys}
        total.update(est=[rows], _is_total=[True])
        yield pd.DataFrame(total)

    partial = df.select(*keys).mapInPandas(summarize, out_schema)
    return partial.groupBy(*keys, "_is_total").agg(F.sum("est").alias("est"))
