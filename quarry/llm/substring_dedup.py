"""Removal of passages that already stand in an earlier document.

Every window of ``window`` words is looked up exactly, without sending each
window over the network:

1. Consecutive windows that share their least ``SEED``-word hash (their
   minimiser) form one run.  Counting the minimisers alone shows which ones
   occur in more than one document; only their runs travel on.
2. A run travels as one packed string of word hashes to the bucket of its
   minimiser.  Equal windows have equal minimisers, so they meet there, and
   sorting the bucket's windows shows the first document of each.
3. Minimisers so frequent that their bucket would be too much for a task are
   unpacked at once, and Spark aggregates their windows before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.texts import batched, bit_filter, free_name, hashed, mixed, packed_hashes, passes, rows, signed, sliding_min, spans_hashed, text_key, unpacked_hashes, words
from quarry.runtime import checkpoint, shuffle_partitions

SEED = 12
#: A bucket holds at most this many runs, or a millionth of all runs if that is more.
BUCKET_RUNS = 1_000
CHUNK_WORDS = 1_000_000


def runs(text: str | None, window: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(minimiser, first window, word hashes) of each run of windows in a text."""
    found = hashed(words(text))
    if len(found) < window:
        return
    seed = min(SEED, window)
    least = sliding_min(spans_hashed(found, seed), window - seed + 1)
    cuts = [0, *(np.flatnonzero(least[1:] != least[:-1]) + 1).tolist(), len(least)]
    for first, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(least[first]), first, found[first : end + window - 1]


def _spans(doc: np.ndarray, at: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Words covered by windows that start at ``at``, as (row, from, to); sorted by row and place."""
    if not len(doc):
        return
    cuts = np.flatnonzero((doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + window)) + 1
    firsts, lasts = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(doc)]]) - 1
    yield from zip(doc[firsts].tolist(), at[firsts].tolist(), (at[lasts] + window).tolist(), strict=True)


def _repeated(held: list[tuple], window: int) -> Iterator[tuple]:
    """(doc_id, text_key, from, to) for windows of packed runs that an earlier document has too."""
    found = mixed(unpacked_hashes(b"".join(r[4] for r in held)))
    sizes = np.array([len(r[4]) // 6 for r in held])
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - window + 1
    row = np.repeat(np.arange(len(held)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = inside + np.repeat([r[3] for r in held], counts)
    at = inside + np.repeat(offsets, counts)
    one, two = spans_hashed(found, window)[at], spans_hashed(found, window, seed=1)[at]
    ids = np.array([r[1] for r in held], np.int64)
    order = np.lexsort((ids[row], two, one))
    one, two, row, place = one[order], two[order], row[order], place[order]
    starts = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
    earliest = ids[row][np.maximum.accumulate(np.where(starts, np.arange(len(one)), 0))]
    later = np.flatnonzero(ids[row] > earliest)
    later = later[np.lexsort((place[later], row[later]))]
    for i, start, end in _spans(row[later], place[later], window):
        yield held[i][1], held[i][2], start, end


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, text_key, spans: the stretches of words (from, to) to remove from each text."""
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((signed(m), doc_id) for doc_id, text, _ in rows(batches) for m, _, _ in runs(text, window))
        return batched(found, pa.schema([("minimiser", pa.int64()), ("doc_id", pa.int64())]))

    counts = checkpoint(
        texts.mapInArrow(count, "minimiser long, doc_id long").groupBy("minimiser")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low != high").select("minimiser", "n")
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    seen = spark.sparkContext.broadcast(bit_filter(counts, "minimiser"))
    # At most a million of them: each has over a millionth of all runs.
    often = [r[0] for r in counts.where(F.col("n") > max(BUCKET_RUNS, total >> 20)).select("minimiser").collect()]
    hot = spark.sparkContext.broadcast(frozenset(often))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            bits = seen.value
            for doc_id, text, key in rows(batches):
                for m, first, found in runs(text, window):
                    if passes(bits, m) and signed(m) not in hot.value:
                        yield signed(m), doc_id, key, first, packed_hashes(found)

        return batched(each(), pa.schema([("minimiser", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("packed", pa.binary())]), 5_000)

    def bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            held: list[tuple] = []
            size = 0
            for row in rows(batches):
                if size > CHUNK_WORDS and held[-1][0] != row[0]:
                    yield from _repeated(held, window)
                    held, size = [], 0
                held.append(row)
                size += len(row[4]) // 6
            if held:
                yield from _repeated(held, window)

        return batched(each(), pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for doc_id, text, key in rows(batches):
                for m, first, found in runs(text, window):
                    if signed(m) in hot.value:
                        pairs = zip(spans_hashed(found, window).view(np.int64).tolist(), spans_hashed(found, window, seed=1).view(np.int64).tolist(), strict=True)
                        yield from ((one, two, doc_id, key, first + i) for i, (one, two) in enumerate(pairs))

        return batched(each(), pa.schema([("one", pa.int64()), ("two", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32())]))

    packed = texts.mapInArrow(pack, "minimiser long, doc_id long, text_key long, first int, packed binary")
    spans = (
        packed.repartition(shuffle_partitions(spark), "minimiser").sortWithinPartitions("minimiser")
        .mapInArrow(bucket, "doc_id long, text_key long, start int, end int")
    )
    if often:
        windows = texts.mapInArrow(unpack, "one long, two long, doc_id long, text_key long, start int")
        # Written out, so that Spark can split the join's tasks at windows that very many documents have.
        first = checkpoint(windows.groupBy("one", "two").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high"))
        spans = spans.union(
            windows.join(first, ["one", "two"]).where("doc_id > low")
            .select("doc_id", "text_key", "start", (F.col("start") + window).alias("end"))
        )
    return spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_spans(text: str, spans: list) -> tuple[str, int]:
    """The text without the words in ``spans``, white space before the others unchanged; words removed."""
    raw, gone, out, at = text.encode("utf-8", "replace"), np.zeros(len(words(text)), bool), [], 0
    for span in spans:
        gone[span["start"] : span["end"]] = True
    for word, drop in zip(raw.split(), gone.tolist(), strict=True):
        end = raw.index(word, at) + len(word)
        if not drop:
            out.append(raw[at:end])
        at = end
    return b"".join(out).decode("utf-8", "replace").lstrip(" \t\n\r\v\f"), int(gone.sum())


def remove_repeated(docs: DataFrame, window: int = 50) -> DataFrame:
    """All rows and columns of ``docs``; ``text`` lacks passages an earlier document has.

    A word goes if a window of ``window`` consecutive words covers it whose words
    also stand, in the same order, in a document with a smaller doc_id.  Windows
    are judged on the texts as given.  A last column, ``_removed`` or a free name
    like it, counts the words removed.  Null texts stay null, texts under
    ``window`` words and those without a doc_id stay whole; rows that repeat a
    doc_id never remove from one another.
    """
    spans = repeated_spans(docs, window)
    packed = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias(free_name(docs, "spans")))
    joined = docs.join(packed, (docs["doc_id"] == packed["_id"]) & (F.xxhash64(docs["text"]) == packed["_key"]), "left")
    at, names = docs.columns.index("text"), [*docs.columns, free_name(docs, "_removed")]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *own, found = batch.columns
            done = [(t, 0) if s is None else without_spans(t, s) for t, s in zip(own[at].to_pylist(), found.to_pylist(), strict=True)]
            own[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.record_batch([*own, pa.array([n for _, n in done], pa.int64())], names=names)

    return joined.select(*[docs[c] for c in docs.columns], packed[packed.columns[-1]]).mapInArrow(
        cut, StructType([*docs.schema.fields, StructField(names[-1], LongType())])
    )
