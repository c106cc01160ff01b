"""The operators applied to a folder of tables, a function per job.

Every function takes (spark, data_dir) and returns the whole result.  Token
files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language_id import identify_languages
from quarry.llm.ngram_join import ngram_join
from quarry.llm.packing import pack_documents
from quarry.llm.piece_encoding import decode_texts, encode_texts
from quarry.llm.quality_classifier import resample
from quarry.llm.quality_rules import quality_rules
from quarry.llm.sharding import interleaved_shards
from quarry.llm.substring_dedup import remove_repeated
from quarry.llm.texts import batched, rows, words
from quarry.llm.vector_search import top_inner_products
from quarry.runtime import read_table


def token_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, on components scaled to integers."""
    table = read_table(spark, data_dir, "embeddings")
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = table.where(finite).select(F.col("vec_id").cast("long"), F.transform(value, lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    return top_inner_products(scaled, F.col("vec_id") % 50 == 0, 5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    found = ngram_join(read_table(spark, data_dir, "documents"), length=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "is_first")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has, as counts and a digest."""
    done = remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = ((doc_id, words(text), n_removed) for doc_id, text, n_removed in rows(batches))
        found = ((doc_id, len(w) + n, n, hashlib.sha256(b" ".join(w)).hexdigest()) for doc_id, w, n in left)
        return batched(found, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    return done.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024 ids, a row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), token_file("byte_bpe_50k.tiktoken"), 1024)


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents weighed by their likeness to those labelled good and not toxic."""
    targets = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    found = resample(read_table(spark, data_dir, "documents"), targets)
    return found.drop("text_key")


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 shards with the same mixture of sources."""
    placed = interleaved_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures of every document and whether it stays."""
    return quality_rules(read_table(spark, data_dir, "documents")).drop("text_key")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's two best segmentations into pieces, and whether the best one gives the text back."""
    model = token_file("piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model, 2)
    best = encoded.select(
        "doc_id", "text_key", F.col("segmentations")[0]["ids"].alias("ids"), F.col("segmentations")[0]["score"].alias("score"),
        F.get("segmentations", F.lit(1))["score"].alias("second_score"),
    )
    return decode_texts(best, "ids", model).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "score", "second_score",
        F.crc32("decoded").alias("decoded_crc32"), F.col("text_key").eqNullSafe(F.xxhash64("decoded")).alias("exact"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by a hash of the id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
