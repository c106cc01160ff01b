"""Exact nearest neighbours by inner product, as tiled matrix products.

Candidates are packed into tiles and queries into blocks.  A block meets every
tile once; of each product only the best few columns per query are kept, and
these short lists are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import batched, rows
from quarry.runtime import checkpoint, shuffle_partitions

TILE, BLOCK, FAN_IN = 4096, 512, 16


def _packed(vectors: DataFrame, size: int, kind: str) -> DataFrame:
    """Rows of (vec_id, vector) as matrices of at most ``size`` rows of one width."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            held: dict[int, list] = {}
            for vec_id, vector in rows(batches):
                own = held.setdefault(len(vector), [])
                own.append((vec_id, vector))
                if len(own) == size:
                    yield matrix(held.pop(len(vector)))
            yield from map(matrix, held.values())

        def matrix(own: list) -> tuple:
            own.sort()
            return len(own[0][1]), np.array([r[0] for r in own], np.int64).tobytes(), np.array([r[1] for r in own], np.int64).tobytes()

        return batched(each(), pa.schema([("width", pa.int32()), (f"{kind}_ids", pa.binary()), (kind, pa.binary())]), 4)

    return vectors.mapInArrow(gather, f"width int, {kind}_ids binary, {kind} binary")


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row, the places of its ``k`` highest scores, the first of equal ones; in order."""
    columns = scores.shape[1]
    if columns > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        above, equal = scores > least, scores == least
        chosen = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        places = np.nonzero(chosen)[1].reshape(len(scores), k)
    else:
        places = np.broadcast_to(np.arange(columns), scores.shape)
    order = np.argsort(-np.take_along_axis(scores, places, 1), axis=1, kind="stable")
    return np.take_along_axis(places, order, 1)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner product.

    Takes vec_id long and vector array<long>; ``is_query`` picks the queries.
    Returns query_id, rank (from 1), vec_id, score; equal scores go to the
    smaller vec_id.  Null ids and vectors that are null or hold a null take no
    part; vectors are compared with those of their own length.  Of rows that
    repeat a vec_id the least vector counts.  Scores must fit a long.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(F.exists("vector", lambda x: x.isNull()), F.lit(False)) & (F.size("vector") > 0)
    vectors = checkpoint(vectors.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    parts = shuffle_partitions(spark)
    tiles = _packed(vectors, TILE, "tile").withColumn("part", F.pmod(F.xxhash64("tile_ids"), F.lit(parts)))
    blocks = _packed(vectors.where(is_query).repartition(max(1, parts // FAN_IN)), BLOCK, "block")
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    top = "array<struct<score:long,vec_id:long>>"

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for width, tile_ids, tile, query_ids, block, part in rows(batches):
                ids, queries = np.frombuffer(tile_ids, np.int64), np.frombuffer(query_ids, np.int64)
                a, b = np.frombuffer(block, np.int64).reshape(-1, width), np.frombuffer(tile, np.int64).reshape(-1, width)
                exact = float(np.abs(a).max()) * float(np.abs(b).max()) * width < 2.0**53
                scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T
                at = np.searchsorted(ids, queries)
                own = np.flatnonzero(ids[np.minimum(at, len(ids) - 1)] == queries)
                best = best_columns(_without(scores, own, at[own]), k)
                values = np.take_along_axis(scores, best, 1)
                for i, query in enumerate(queries.tolist()):
                    found = zip(values[i].tolist(), ids[best[i]].tolist(), strict=True)
                    yield query, part, [{"score": s, "vec_id": v} for s, v in found if v != query]

        return batched(each(), pa.schema([("query_id", pa.int64()), ("part", pa.int64()), ("top", pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())])))]))

    lists = tiles.join(blocks, ["part", "width"]).select("width", "tile_ids", "tile", "block_ids", "block", "part").mapInArrow(
        multiply, f"query_id long, part long, top {top}"
    )
    first = F.expr(f"slice(array_sort(flatten(collect_list(top)), (a, b) -> case when a.score > b.score then -1 when a.score < b.score then 1 when a.vec_id < b.vec_id then -1 when a.vec_id > b.vec_id then 1 else 0 end), 1, {k})")
    while True:
        parts = -(-parts // FAN_IN)
        lists = lists.withColumn("part", F.expr(f"part div {FAN_IN}")).groupBy("query_id", "part").agg(first.alias("top"))
        if parts == 1:
            break
    return lists.select("query_id", F.posexplode("top").alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score"
    )


def _without(scores: np.ndarray, at_row: np.ndarray, at_column: np.ndarray) -> np.ndarray:
    """Scores with the given cells below all others."""
    out = scores.copy()
    out[at_row, at_column] = np.iinfo(np.int64).min + 1
    return out
