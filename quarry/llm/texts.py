"""Helpers shared by the text operators: words, hashes, row streams, shared tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.runtime import checkpoint_root, shuffle_partitions

#: Odd multipliers of the 64-bit hashes below.
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
OUT_ROWS = 50_000
#: Bits of a ``bit_filter``: 16 MB on every executor at most, and ``SPARSE`` times its keys if that is less.
FILTER_BITS, SPARSE = 27, 32
#: ``frequent`` counts keys with equal upper ``RANGE_BITS`` together, after a task has sorted ``HELD_KEYS`` or all.
RANGE_BITS, HELD_KEYS = 10, 2_000_000


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space; ``lower`` changes A-Z only."""
    raw = (text or "").encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def hashed(items: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    out = (values ^ (values >> np.uint64(31))) * MIX_A
    out = (out ^ (out >> np.uint64(29))) * MIX_B
    return out ^ (out >> np.uint64(32))


def spans_hashed(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    base = np.uint64(0x5851F42D4C957F2D + 8 * seed)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.cumprod(np.full(len(values), base))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(len(values) - length + 1, inverse))
    return mixed((sums[length:] - sums[:-length]) * back)


def packed_hashes(found: np.ndarray) -> bytes:
    """The upper six bytes of each hash, enough to tell the words or shingles of a group apart."""
    return found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_hashes(packed: bytes) -> np.ndarray:
    """What ``packed_hashes`` kept, the lower two bytes 0."""
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in log(width) passes."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def stored(table: DataFrame) -> DataFrame:
    """Write a table beside the session's checkpoints and read it back.

    Cuts lineage as a checkpoint does, in a fraction of its space.
    """
    path = f"{checkpoint_root(table.sparkSession)}/tables/{uuid.uuid4().hex}"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def text_key() -> Column:
    """Tells rows apart that repeat a doc_id with another text."""
    return F.xxhash64("text")


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a slice at a time to bound memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 512).columns), strict=True)


def batched(out: Iterable[tuple], schema: pa.Schema, size: int = OUT_ROWS) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of ``size`` rows."""
    held: list[tuple] = []
    for row in out:
        held.append(row)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows of a partition sorted by its first ``keys`` columns, a group at a time."""
    held: list[tuple] = []
    for row in rows(batches):
        if held and held[0][:keys] != row[:keys]:
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def frequent(table: DataFrame, find: Callable[[pa.RecordBatch], Iterable[np.ndarray]], least: int, bits: int = 42) -> DataFrame:
    """The 64-bit keys that ``find`` meets ``least`` times or more in all of ``table``, as ``key``.

    Keys are told apart, and returned, by their upper ``bits``, 42 at most: sorted,
    these travel in three bytes each, or in one if they are 27.  So a few keys too
    many may count as frequent, never one too few.
    """
    rest, unused = bits - RANGE_BITS, np.uint64(64 - bits)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(held: list[np.ndarray]) -> Iterator[tuple]:
            own = np.sort(np.concatenate(held)) >> unused
            edges = np.searchsorted(own, np.arange(1, 1 << RANGE_BITS, dtype=np.uint64) << np.uint64(rest))
            for at, part in enumerate(np.split((own & np.uint64((1 << rest) - 1)).astype("<u4"), edges)):
                if len(part):
                    # Steps between neighbours are small; byte by byte, their upper ones compress to nothing.
                    yield at, np.diff(part, prepend=part.dtype.type(0)).view(np.uint8).reshape(-1, 4).T.tobytes()

        def each() -> Iterator[tuple]:
            held, size = [], 0
            for batch in batches:
                for keys in find(batch):
                    held.append(keys)
                    size += len(keys)
                    if size > HELD_KEYS:
                        yield from ranges(held)
                        held, size = [], 0
            if size:
                yield from ranges(held)

        return batched(each(), pa.schema([("range", pa.int32()), ("steps", pa.binary())]), 1_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 1):
            parts = [np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for _, steps in group]
            keys, counts = np.unique(np.concatenate([np.cumsum(p, dtype=np.uint32) for p in parts]), return_counts=True)
            often = keys[counts >= least].astype(np.uint64) | np.uint64(group[0][0] << rest)
            yield pa.record_batch([pa.array((often << unused).view(np.int64))], names=["key"])

    return (
        table.mapInArrow(cut, "range int, steps binary")
        .repartition(shuffle_partitions(table.sparkSession), "range").sortWithinPartitions("range").mapInArrow(count, "key long")
    )


def bit_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A filter of bounded size that passes every 64-bit key of ``column``, and few others.

    What passes must still be joined with the keys; a fuller filter lets more
    rows travel to that join and changes no result.
    """
    top = f"shiftrightunsigned({column}, {64 - FILTER_BITS})"
    cells = keys.select(F.expr(f"cast(shiftright({top}, 5) as int)").alias("cell"), F.expr(f"shiftleft(1L, cast({top} % 32 as int))").alias("bit"))
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    out[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    spare = FILTER_BITS - max(10, (SPARSE * int(np.bitwise_count(out).sum())).bit_length())
    if spare <= 0:
        return out
    # Keys fall into place by their upper bits, so a smaller filter merges neighbours.
    # A bit takes a byte while they are merged, so only a part of the filter is spread out at a time.
    return np.concatenate([
        np.packbits(np.unpackbits(part, bitorder="little").reshape(-1, 1 << spare).any(axis=1), bitorder="little")
        for part in np.split(out.view(np.uint8), 64)
    ]).view(np.uint32)


def _unused(bits: np.ndarray) -> int:
    """How many lower bits of a key a filter ignores."""
    return 64 - (32 * len(bits)).bit_length() + 1


def passes(bits: np.ndarray, key: int) -> bool:
    """Whether a ``bit_filter`` lets an unsigned 64-bit key through."""
    at = key >> _unused(bits)
    return bool(int(bits[at >> 5]) >> (at & 31) & 1)


def all_pass(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``passes`` for an array of keys."""
    at = (keys >> np.uint64(_unused(bits))).astype(np.int64)
    return (bits[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)


def signed(key: int) -> int:
    """An unsigned 64-bit hash as Spark's long."""
    return key - (1 << 64) if key >> 63 else key


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``table`` has such a column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_decision(docs: DataFrame, decided: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``decided`` (doc_id, text_key, ...) to the rows of ``docs`` it speaks of.

    Columns of ``docs`` keep their names; those of ``decided`` come in one last
    struct column, ``_decided`` or a free name like it.
    """
    packed = decided.select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
        F.struct(*[c for c in decided.columns if c not in ("doc_id", "text_key")]).alias(free_name(docs, "_decided")),
    )
    same = docs["doc_id"].eqNullSafe(packed["_id"]) & (F.xxhash64(docs["text"]) == packed["_key"])
    return docs.join(packed, same, how).select(*[docs[c] for c in docs.columns], packed[packed.columns[-1]])
