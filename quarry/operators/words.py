"""Word count over a text collection.

Tokens split on U+0020 only, the way Java's ``String.split(" ")`` does (see
:func:`quarry.functions.tokens`); words are exact, case-sensitive strings.
Counting is a ``groupBy`` with map-side partial aggregation, so even a word
that makes up a third of all tokens is summed per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import tokens
from quarry.operators.ranking import ordered_totals


def tokenize(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per token: line id, 1-based position, word."""
    return lines.select(id_col, F.posexplode(tokens(value_col)).alias("_pos", "word")).select(
        id_col, (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def words(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(*keep, F.explode(tokens(value_col)).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of every distinct word; no order."""
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by(lines: DataFrame, by: str, value_col: str = "value") -> DataFrame:
    return words(lines, value_col, (by,)).groupBy(by, "word").agg(F.count(F.lit(1)).alias("count"))


def pair_lines(counts: DataFrame) -> DataFrame:
    """'(word,count)' text lines, no escaping."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"),
                                  F.lit(")")).alias("line"))


def ranked(counts: DataFrame) -> DataFrame:
    """Counts with share of all tokens and a rank (count descending, word ascending).

    Ranking is range-partitioned, so a vocabulary of any size is never
    gathered into one task.
    """
    out = ordered_totals(counts, [F.col("count").desc(), F.col("word").asc()], sums=["count"],
                         rank_col="rank", totals=True)
    return out.select("word", "count", (F.col("count") / F.col("total_count")).alias("share"), "rank")


def corpus_shape(lines: DataFrame, by: str = "source_file", value_col: str = "value") -> DataFrame:
    """Per file: lines, empty lines, space-only lines, tokens and characters."""
    v = F.col(value_col)
    return lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.length(v) == 0).alias("n_empty"),
        F.count_if((F.length(v) > 0) & (F.length(F.rtrim(v)) == 0)).alias("n_blank"),
        F.sum(F.size(tokens(value_col))).cast("bigint").alias("n_tokens"),
        F.sum(F.length(v)).cast("bigint").alias("n_chars"),
    )


def distinctive_words(lines: DataFrame, by: str = "source_file", value_col: str = "value", k: int = 10) -> DataFrame:
    """The ``k`` words of each file that set it apart from the others.

    The score is a word's count in the file times the logarithm of all files
    over those that hold the word, to six decimals; equal scores go by word.
    The empty word is left out.  Each task keeps its own first ``k`` of a file
    before rows are moved.
    """
    counts = word_count_by(lines, by, value_col).where("word != ''")
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_holding"))
    files = lines.select(by).distinct().count()
    score = F.round(F.col("count") * F.log(F.lit(float(files)) / F.col("_holding")), 6)
    w = Window.partitionBy(by).orderBy(F.col("score").desc(), "word")
    ranked = counts.join(holding, "word").withColumn("score", score).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(by, "rank", "word", "count", "score")
