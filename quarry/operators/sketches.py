"""Bounded-memory summaries: distinct counts and heavy hitters.

* Distinct counts use Spark's built-in HyperLogLog sketches
  (``hll_sketch_agg``): each group keeps a fixed-size sketch, mergeable across
  tasks; small cardinalities are counted exactly in the sketch's coupon mode.
* Heavy hitters use weighted Misra-Gries summaries.  Each task keeps at most
  ``k`` counters: after every Arrow batch, when more than ``k`` keys are held,
  the (k+1)-th largest counter is subtracted from all and non-positive ones
  are dropped.  Per-task summaries are merged by summing (a shuffle of at
  most ``k`` rows per task).  The merged estimate undercounts a key by at
  most W / (k + 1) for total weight W, which sets the candidate cut-off and
  the reported estimate (lower bound plus half the error bound).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.runtime import checkpoint

NULL_FLAG, VALUE_FLAG = "0", "1"


def approx_distinct(value_col: str, lg_k: int = 14) -> Column:
    """Estimated distinct non-NULL values of ``value_col``.

    Exact up to 2^lg_k values, with a relative error of about 1 / 2^(lg_k/2) beyond.
    """
    # Sketches skip empty text, so every value gets a leading character.
    value = F.concat(F.lit("="), F.col(value_col).cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_k)).cast("double")


def _summarize(batches, k: int):
    counters = pd.Series(dtype="float64")
    total = 0.0
    for batch in batches:
        w = batch["weight"].astype("float64")
        total += float(w.sum())
        add = w.groupby(batch["key"].to_numpy()).sum()
        counters = counters.add(add, fill_value=0.0)
        if len(counters) > k:
            cut = np.partition(counters.to_numpy(), len(counters) - (k + 1))[len(counters) - (k + 1)]
            counters = counters - cut
            counters = counters[counters > 0]
    out = pd.DataFrame({"key": counters.index.astype(object), "lower": counters.to_numpy(), "total": 0.0})
    out = pd.concat([out, pd.DataFrame({"key": [None], "lower": [0.0], "total": [total]})], ignore_index=True)
    yield out


def heavy_hitters(df: DataFrame, key: Column, weight: Column, min_share: float, k: int) -> DataFrame:
    """Keys whose weight is at least ``min_share`` of the total, from one pass.

    Returns ``key``, ``estimate`` (within W / (2 (k + 1)) of the exact weight)
    and ``total`` (W).  Every key at or above the share is returned; a key
    returned has weight at least ``min_share * W - W / (k + 1)``.  Weights must
    be non-negative; rows with a NULL weight are skipped.  A NULL key is a
    key of its own.
    """
    flagged = F.when(key.isNull(), F.lit(NULL_FLAG)).otherwise(F.concat(F.lit(VALUE_FLAG), key.cast("string")))
    rows = df.select(flagged.alias("key"), weight.cast("double").alias("weight")).where(F.col("weight").isNotNull())
    summaries = rows.mapInPandas(lambda it: _summarize(it, k), "key string, lower double, total double")
    merged = summaries.groupBy("key").agg(F.sum("lower").alias("lower"), F.sum("total").alias("total"))
    # At most k rows per task: materialise once, then read the total from it.
    merged = checkpoint(merged)
    total = merged.where(F.col("key").isNull()).select("total").collect()
    w_total = float(total[0]["total"]) if total else 0.0
    slack = w_total / (k + 1)
    found = merged.where(F.col("key").isNotNull() & (F.col("lower") >= F.lit(min_share * w_total - slack)))
    decoded = F.when(F.col("key") == NULL_FLAG, F.lit(None).cast("string")).otherwise(F.substring(F.col("key"), 2, 1 << 30))
    return found.select(decoded.alias("key"), (F.col("lower") + F.lit(slack / 2.0)).alias("estimate"),
                        F.lit(w_total).alias("total"))


def k_for(min_share: float, low_share: float, rel_error: float) -> int:
    """Counters needed so that keys below ``low_share`` are never returned and
    estimates of returned keys are within ``rel_error`` of their weight."""
    eps = min(min_share - low_share, 2.0 * rel_error * low_share)
    return int(np.ceil(1.0 / eps))
