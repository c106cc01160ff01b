"""Size of a table, whole or per group (split sizes, rows per file)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n_rows (per group when ``by`` is given) and n_cols, the data columns."""
    n_cols = len([c for c in df.columns if c not in by])
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(n_cols).cast("int").alias("n_cols"))
