"""Language identification by the nearest of several centroids per language.

A text is the vector of the n-grams of its words: a damped count of each, weighed
by the rarity of the n-gram among all texts to learn from, with length one.  The
texts of a language form clusters; a text gets the language of the centroid with
the highest cosine, and is marked as rejected where that is lower than for
nearly all texts the language was learned from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import batched
from quarry.runtime import checkpoint

#: N-grams of one to three bytes, by hash.
FEATURES, LONGEST = 1 << 13, 3
#: Texts are cut into pieces of this many bytes, which overlap, to bound memory.
PIECE = 1 << 20
#: Texts whose vectors are held at once.
BATCH = 256
PASSES = 10
#: ASCII characters other than letters part words.
PARTED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
#: Share of the texts learned from that would be rejected.
REJECTED = 0.001
UNKNOWN = "und"


class Model(NamedTuple):
    """Rarity of each n-gram, one row per centroid with its language's place in ``names``, least cosine by language."""

    rarity: np.ndarray
    centroids: np.ndarray
    language: np.ndarray
    names: list[str]
    least: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the lower-cased words, each between single spaces."""
    raw = np.frombuffer(b" ".join([b"", *text.lower().encode("utf-8", "replace").translate(PARTED).split(), b""]), np.uint8)
    out = np.zeros(FEATURES, np.int64)
    for start in range(0, len(raw), PIECE):
        own = raw[start : start + PIECE + LONGEST - 1].astype(np.uint32)
        code = np.zeros(len(own), np.uint32)
        for length in range(1, LONGEST + 1):
            code = code[: len(own) - length + 1] * np.uint32(257) + own[length - 1 :] + np.uint32(1)
            places = code * np.uint32(2654435761) >> np.uint32(32 - FEATURES.bit_length() + 1)
            out += np.bincount(places[:PIECE], minlength=FEATURES)
    return out


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighed = np.log1p(counts, dtype=np.float32) * rarity
    return weighed / np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """At most ``k`` centroids of length one; they start at texts evenly spread by likeness to the mean."""
    order = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centroids = vectors[order[(2 * np.arange(k) + 1) * len(order) // (2 * k)]]
    for _ in range(PASSES):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == own].sum(axis=0) for own in np.unique(nearest)])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def fit(examples: DataFrame, clusters: int = 4, sample: int = 8_000) -> Model | None:
    """Learn from rows of (text, lang) that have both; None if there are none.

    The rarity of n-grams counts all texts.  Centroids come from a sample of about
    ``sample`` texts, picked by their hash, with equal numbers of each language
    as far as it has them; one task clusters one language.  Only the centroids
    and the rarities, whose size the corpus doesn't change, reach the driver.
    """

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[:-1] += ngram_counts(text.as_py()) > 0
                found[-1] += 1
        yield pa.record_batch([pa.array(np.arange(FEATURES + 1)), pa.array(found)], names=["feature", "n"])

    counted = examples.select("text").mapInArrow(occurrences, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    found = counted.set_index("feature").n.reindex(range(FEATURES + 1), fill_value=0).to_numpy()
    if not found[-1]:
        return None
    rarity = np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + np.float32(1e-3)
    # A row per language, far less than the centroids of each.
    sizes = checkpoint(examples.groupBy("lang").count())
    share = F.lit(sample / sizes.count()) / F.col("count")
    chosen = examples.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text", "row"), F.lit(1 << 30)) < share * (1 << 30))

    def learn(own: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([_vectors(np.stack([ngram_counts(t) for t in own.text[at : at + BATCH]]), rarity) for at in range(0, len(own), BATCH)])
        centroids = clustered(vectors, min(clusters, len(vectors)))
        least = np.quantile((vectors @ centroids.T).max(axis=1), REJECTED)
        return pd.DataFrame({"lang": own.lang.iloc[0], "centroids": [centroids.astype(np.float32).tobytes()], "least": float(least)})

    learned = chosen.select("lang", "text").groupBy("lang").applyInPandas(learn, "lang string, centroids binary, least double").toPandas().sort_values("lang")
    centroids = [np.frombuffer(c, np.float32).reshape(-1, FEATURES) for c in learned.centroids]
    return Model(rarity, np.concatenate(centroids), np.repeat(np.arange(len(centroids)), [len(c) for c in centroids]), list(learned.lang), learned.least.to_numpy())


def identify_languages(docs: DataFrame, learn_from: Column, clusters: int = 4, sample: int = 8_000) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score (the cosine, 0 to 1), rejected.

    Takes doc_id, text and lang; other columns are ignored.  Rows where
    ``learn_from`` holds and that have a text with a letter and a lang are learned
    from, see ``fit``.  A text that is null or has no letter is ``und`` with score
    0 and counts as rejected, and so is every text if there is nothing to learn
    from.  Texts are read whole.  Repeated rows are answered one by one; of
    equally near centroids the first by language counts.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    examples = docs.where(learn_from & lettered & F.col("lang").isNotNull())
    model = fit(examples.select("text", "lang", F.col("doc_id").alias("row")), clusters, sample)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, BATCH):
                    ids, texts = (c.to_pylist() for c in batch.slice(start, BATCH).columns)
                    known = [t for t in texts if t is not None] if model else []
                    found = iter(nearest(known) if known else [])
                    yield from ((i, *(next(found) if model and t is not None else (UNKNOWN, 0.0, True))) for i, t in zip(ids, texts, strict=True))

        def nearest(texts: list[str]) -> Iterator[tuple]:
            cosines = _vectors(np.stack([ngram_counts(t) for t in texts]), model.rarity) @ model.centroids.T
            best = cosines.argmax(axis=1)
            scores, languages = np.clip(cosines[np.arange(len(best)), best], 0, 1), model.language[best]
            return zip([model.names[i] for i in languages], scores.tolist(), (scores < model.least[languages]).tolist(), strict=True)

        return batched(each(), schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.when(lettered, F.col("text")).alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")
