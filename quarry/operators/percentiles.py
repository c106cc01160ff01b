"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import ordered_totals


def percentiles(df: DataFrame, key: str, values: Mapping[str, Column], percents: Sequence[int], count: str = "n") -> DataFrame:
    """Rows per ``key`` as ``count``, and a column ``<name>_p<percent>`` for each value and percentage.

    The p-th percentile is the smallest value that at least p percent of the
    group's values do not exceed, so it always occurs; NULLs are left out, and
    a group without values has none.  Values are counted before they are put in
    order over many tasks, so no group is ever gathered.
    """
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), value.cast("bigint").alias("value")) for name, value in values.items()]))
    counts = df.select(key, each.alias("_of")).groupBy(key, "_of.name", "_of.value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("known", F.when(F.col("value").isNotNull(), F.col("n")))
    placed = ordered_totals(counts, [F.col("value").asc_nulls_last()], sums=["known"], group_cols=[key, "name"], totals=True)

    def percentile(name: str, percent: int) -> Column:
        reached = (F.col("name") == name) & (100 * F.col("cum_known") >= percent * F.col("total_known"))
        return F.min(F.when(reached, F.col("value"))).alias(f"{name}_p{percent}")

    rows = F.sum(F.when(F.col("name") == next(iter(values)), F.col("n"))).alias(count)
    return placed.groupBy(key).agg(rows, *[percentile(name, p) for name in values for p in percents])
