"""Packing of tokenised documents into sequences of a fixed length.

Bins are filled best-fit, largest item first.  Every partition packs its own
items and lets go of the bins that are nearly full; the others move on as items
and are packed again with those of other partitions, round by round.  Partitions
get fewer as bins do, so a task never holds more than a set number of them.  The
rounds end with a single partition, or when they hardly merge any more bins.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import batched, rows
from quarry.runtime import checkpoint, shuffle_partitions

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2
FAN_IN = 8
#: Tokens that a bin may lack to leave before the last round.
SLACK = 4
#: Items that one task packs, about.
TASK_ITEMS = 100_000
#: Another round is worth it if the last one merged this share of its bins.
GAIN = 0.01
PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long"


def byte_encoder(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from a file of ranks; no string in a text is special."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of ``size``, but the first may be shorter."""
    first = length % size or size
    return [(0, min(first, length)), *((at, size) for at in range(first, length, size))]


def pieces(docs: DataFrame, ranks_path: str, size: int = 1024) -> DataFrame:
    """Pieces of every document's token ids, each at most ``size`` long, with a checksum of the ids."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)

        def each() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                ids = np.array([*encoder.encode_ordinary(text or ""), END], "<u4")
                for i, (start, length) in enumerate(cut(len(ids), size)):
                    yield doc_id, i, start, length, zlib.crc32(ids[start : start + length].tobytes())

        return batched(each(), pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECE)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items, largest first, each into the fullest bin that has room; returns the items of each bin."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # a bit for each amount of room that some bin has
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        room -= sizes[i]
        with_room[room].append(at)
        rooms |= 1 << room
    return bins


def pack(items: DataFrame, size: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; sequences hold at most ``size`` tokens.

    Pieces that fill a sequence alone are never moved.  Sequence numbers are
    unique, not consecutive; offsets in a sequence have no gaps.
    """
    spark = items.sparkSession
    fields = [c.split()[0] for c in PIECE.split(", ")]
    member = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])
    schema = pa.schema([("sequence_id", pa.int64()), ("full", pa.bool_()), ("used", pa.int32()), ("members", pa.list_(member))])

    def packed(number: int):
        def one_round(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def each() -> Iterator[tuple]:
                held = sorted(rows(batches), key=lambda r: (r[0], [tuple(-1 if v is None else v for v in m.values()) for m in r[1]]))
                first = ((number << 24) + TaskContext.get().partitionId()) << 32
                for i, own in enumerate(best_fit([r[0] for r in held], size)):
                    used = sum(held[j][0] for j in own)
                    yield first + i, used + SLACK >= size, used, [m for j in own for m in held[j][1]]

            return batched(each(), schema, 5_000)

        return one_round

    items = checkpoint(items)
    whole = F.col("length") == size
    bins = items.where(~whole).select(F.col("length").alias("used"), F.array(F.struct(*fields)).alias("members"))
    held, parts, number, done = bins.count(), shuffle_partitions(spark), 1, []
    parts = max(parts, -(-held // TASK_ITEMS))
    while True:
        out = checkpoint(bins.repartition(parts).mapInArrow(packed(number), f"sequence_id long, full boolean, used int, members array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>"))
        left, made = out.agg(F.count_if(~F.col("full")), F.count("*")).first()
        # Bins that no longer find partners leave as they are.
        if parts == 1 or made > (1 - GAIN) * held:
            done.append(out.select("sequence_id", "members"))
            break
        done.append(out.where("full").select("sequence_id", "members"))
        bins, held, number = out.where(~F.col("full")).select("used", "members"), left, number + 1
        parts = max(-(-parts // FAN_IN), -(-left // TASK_ITEMS))
    alone = items.where(whole).select(*fields, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.union(more)
    sums = F.expr("transform(members, (m, i) -> named_struct('m', m, 'offset', aggregate(slice(members, 1, i), 0L, (s, x) -> s + x.length)))")
    placed = sequences.select("sequence_id", F.inline(sums)).select(*[F.col(f"m.{c}").alias(c) for c in fields], (F.col("sequence_id") + F.lit(1 << 60)).alias("sequence_id"), "offset")
    return alone.union(placed)


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), end each with an end token and pack them.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  Only documents longer than ``size`` are cut.  Null and
    empty texts are a single end token; repeated rows are packed once each; an
    empty table gives no sequences.
    """
    return pack(pieces(docs, ranks_path, size), size)
