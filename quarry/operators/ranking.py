"""Ranks, running totals and group totals over ordered data.

Two strategies:

* ``rank_bounded`` numbers rows with one global window.  Spark runs such a
  window in a single task, so it is only used on aggregated reports whose
  key is a small code (region, application type, sub-type).
* ``ordered_totals`` works for any number of rows.  It range-partitions the
  rows on the group and sort keys, pins each row's partition with a reliable
  checkpoint, computes running sums inside each partition, and adds the
  totals of the earlier partitions of the same group (a table with one row
  per partition and group).  No task ever sees more than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import checkpoint, shuffle_partitions


def rank_bounded(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based ``row_number`` over the whole (small, aggregated) frame."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ordered_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    rank_col: str | None = None,
    totals: bool = False,
    num_partitions: int | None = None,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Running sums (inclusive) and ranks within each group, in ``order``.

    For each column ``c`` in ``sums`` the result has ``cum_c`` (sum over this
    and all earlier rows of the group; NULLs skipped, 0 when none) and, with
    ``totals=True``, ``total_c`` (the group's sum, NULL when all are NULL).
    ``rank_col`` numbers rows from 1 within each group.  For each column ``c`` in
    ``maxima`` the result has ``before_c``, its maximum over earlier rows of the
    group (NULL for the first).  ``order`` must be a total order within a group,
    so the result is deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    group_order = [F.col(g).asc_nulls_first() for g in group_cols]
    keyed = df.repartitionByRange(n, *group_order, *order).withColumn(
        "_part", F.spark_partition_id()
    )
    # The partition id must stay the same for both uses below.
    keyed = checkpoint(keyed)

    w_local = (
        Window.partitionBy("_part", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_cols = [F.sum(F.col(c)).over(w_local).alias(f"_loc_{c}") for c in sums]
    w_earlier = w_local.rowsBetween(Window.unboundedPreceding, -1)
    local_cols += [F.max(F.col(c)).over(w_earlier).alias(f"_max_{c}") for c in maxima]
    if rank_col:
        local_cols.append(
            F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order)).alias("_loc_n")
        )
    local = keyed.select("*", *local_cols)

    part_aggs = [F.sum(F.col(c)).alias(f"_part_{c}") for c in sums]
    part_aggs += [F.max(F.col(c)).alias(f"_part_max_{c}") for c in maxima]
    part_aggs.append(F.count(F.lit(1)).alias("_part_n"))
    per_part = keyed.groupBy("_part", *group_cols).agg(*part_aggs)
    w_before = (
        Window.partitionBy(*group_cols)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    w_group = Window.partitionBy(*group_cols)
    off_cols = [F.coalesce(F.sum(f"_part_{c}").over(w_before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    off_cols.append(F.coalesce(F.sum("_part_n").over(w_before), F.lit(0)).alias("_off_n"))
    off_cols += [F.max(f"_part_max_{c}").over(w_before).alias(f"_off_max_{c}") for c in maxima]
    if totals:
        off_cols += [F.sum(f"_part_{c}").over(w_group).alias(f"total_{c}") for c in sums]
    offsets = per_part.select("_part", *group_cols, *off_cols)
    offsets = offsets.select(
        *[F.col(c).alias(f"_o_{c}") if c in ("_part", *group_cols) else F.col(c) for c in offsets.columns]
    )

    cond = local["_part"] == offsets["_o__part"]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = local.join(offsets, cond, "inner")

    out_cols = [F.col(c) for c in df.columns]
    for c in sums:
        out_cols.append((F.coalesce(F.col(f"_loc_{c}"), F.lit(0)) + F.col(f"_off_{c}")).alias(f"cum_{c}"))
        if totals:
            out_cols.append(F.col(f"total_{c}"))
    out_cols += [F.greatest(f"_max_{c}", f"_off_max_{c}").alias(f"before_{c}") for c in maxima]
    if rank_col:
        out_cols.append((F.col("_loc_n") + F.col("_off_n")).cast("int").alias(rank_col))
    return joined.select(*out_cols)
