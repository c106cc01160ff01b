"""Selection of documents that resemble good ones, by importance resampling.

Two generative models are counted over hashed words and word pairs, as shares of
texts that hold them: one over all texts, one over texts labelled good.  A document's weight is the ratio of its
probabilities under them.  Gumbel noise on the log weights turns "take the k
largest" into drawing k documents without replacement in proportion to their
weights; k is the number of documents that the target explains about as well.

Raw text is the target's kind plus an unknown share of other text.  Ratios are
therefore taken to the share of raw text that is of the target's kind: words of
good documents have a ratio of one, whatever the length of the text, and only
words that good documents avoid weigh against it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import batched, rows, text_key
from quarry.operators.ranking import ordered_totals
from quarry.runtime import checkpoint

#: Half of them for single tokens, so that the many pairs don't drown a telling word.
BUCKETS = 1 << 20
#: Labelled good documents that the target model learns from, at most; an 8-byte id each.
MOST_TARGETS = 200_000
#: Texts added to both models' counts.
PRIOR = 0.5
#: Log ratios count from this many standard errors on, and from this size on, so that
#: neither chance nor words that all kinds of text share add up over a long text.
ERRORS, LEAST_RATIO = 4.0, 2.5
#: Log weight by which a document may fall short of the target and still count as like it.
MARGIN = 2.0
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def features(text: str | None) -> np.ndarray:
    """Buckets of the text's tokens and of its pairs of tokens, lower case, each once."""
    found = TOKEN.findall((text or "").lower())
    one = np.fromiter((xxhash.xxh32_intdigest(t) for t in found), np.uint64, len(found))
    two = (one[:-1] * np.uint64(0x9E3779B1) + one[1:] * np.uint64(0x85EBCA77) + np.uint64(1)) >> np.uint64(13)
    half = np.uint64(BUCKETS // 2)
    return np.unique(np.concatenate([one % half, two % half + half]).astype(np.int64))


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """log of target over raw probability for each bucket, from all texts and those of ``targets``."""
    ids = np.array(sorted(r[0] for r in targets.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TARGETS).collect()), np.int64)
    good = docs.sparkSession.sparkContext.broadcast(frozenset(ids.tolist()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for doc_id, text in rows(batches):
            found = features(text)
            sums[0, found] += 1
            if doc_id in good.value:
                sums[1, found] += 1
        at = np.flatnonzero(sums[0])
        yield pa.record_batch([pa.array(at), pa.array(sums[0, at]), pa.array(sums[1, at])], names=["bucket", "raw", "target"])

    summed = (
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    )
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[summed["bucket"].to_numpy()] = summed["raw"].to_numpy()
    target[summed["bucket"].to_numpy()] = summed["target"].to_numpy()
    return _ratios(raw, target)


def _ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratios of two rows of counts, zero where chance explains them."""
    share = target / np.maximum(raw, 1)
    order = np.argsort(share)
    half = np.searchsorted(np.cumsum(raw[order]), raw.sum() / 2)
    expected = raw * share[order[min(half, len(order) - 1)]]
    found = np.log((target + PRIOR) / (expected + PRIOR))
    return np.sign(found) * np.maximum(np.abs(found) - np.maximum(ERRORS / np.sqrt(expected + 1), LEAST_RATIO), 0)


def resample(docs: DataFrame, targets: DataFrame, seed: int = 29) -> DataFrame:
    """Score every document and draw those that resemble the targets.

    ``docs`` has doc_id and text, ``targets`` the doc_id of good documents among
    them.  Returns doc_id, text_key, n_features, log_weight, draw (log weight plus
    Gumbel noise from a seeded hash), kept.  Null and wordless texts have weight
    one and are kept, as nothing speaks against them; without targets all
    documents weigh the same.  Repeated rows are judged alike and count each.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, targets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for doc_id, text, key in rows(batches):
                found = features(text)
                yield doc_id, key, len(found), float(ratios.value[found].sum())

        return batched(each(), pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_features", pa.int64()), ("log_weight", pa.float64())]))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11).cast("double") + 0.5) / float(1 << 53)
    scored = checkpoint(
        docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
        .mapInArrow(weigh, "doc_id long, text_key long, n_features long, log_weight double")
    ).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    count = scored.where(F.col("log_weight") > -MARGIN).count()
    ranked = ordered_totals(scored.withColumn("one", F.lit(1)), [F.col("draw").desc(), F.col("doc_id"), F.col("text_key")], sums=["one"])
    return ranked.select("doc_id", "text_key", "n_features", "log_weight", "draw", (F.col("cum_one") <= count).alias("kept"))
