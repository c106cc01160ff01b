"""The range-partitioned running totals equal a plain window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ranking import ordered_totals


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ordered_totals_match_window(spark, parts):
    rng = random.Random(parts)
    # Made-up rows: a hot group, a NULL group, NULL values and repeated values.
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), i, rng.choice([None, 1, 2, 3, 5, 8])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k int, v bigint")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    got = ordered_totals(df, order, sums=["v"], group_cols=["g"], rank_col="rank", totals=True,
                         num_partitions=parts)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "g", "k", "v",
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("cum_v"),
        F.sum("v").over(Window.partitionBy("g")).alias("total_v"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
