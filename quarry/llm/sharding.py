"""Dealing documents into training shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import ordered_totals


def interleaved_shards(docs: DataFrame, shards: int = 16, stratum: str = "source", seed: int = 17) -> DataFrame:
    """Assign each document to one of ``shards`` shards of equal row counts (at most one apart).

    Rows of each source are shuffled by a seeded hash and numbered; the k-th of
    n rows stands at the fraction (k - 1/2)/n.  Sorting all rows by that fraction
    spreads every source evenly over the order, so equal cuts of it hold the same
    mixture.  Both orders are ranked by range partitions: a source with most of
    the rows is spread over as many tasks as any other data.

    Takes doc_id, text and the column named by ``stratum``; returns doc_id, size
    (UTF-8 bytes of the text plus 1), text_crc32, shard, slot (place in the
    shard, from 0).  Null texts count as empty, a null source is a source of its
    own, repeated rows get a place each.
    """
    text = F.coalesce("text", F.lit(""))
    small = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(stratum).cast("string").alias("stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit(1).alias("one"),
    ).withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    tie = [F.col("shuffled"), F.col("doc_id"), F.col("text_crc32")]
    inside = ordered_totals(small, tie, sums=["one"], group_cols=["stratum"], totals=True)
    fraction = (F.col("cum_one") - 0.5) / F.col("total_one")
    spread = inside.select("doc_id", "stratum", "size", "text_crc32", "shuffled", "one", fraction.alias("fraction"))
    order = [F.col("fraction"), F.col("stratum").asc_nulls_first(), *tie]
    placed = ordered_totals(spread, order, sums=["one"], totals=True)
    shard = F.expr(f"(cum_one - 1) * {shards} div total_one")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"cum_one - 1 - (shard * total_one + {shards - 1}) div {shards}").cast("long").alias("slot"),
    )
