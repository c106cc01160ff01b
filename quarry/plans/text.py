"""Word-count jobs over ``corpus_lines`` (line_id, source_file, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sketches, words
from quarry.runtime import output_dir, read_table, written
from quarry.sources import files
from quarry.sources.text_files import read_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


# DuckDB: tokens by the same rule.  Trailing spaces are dropped first; a line of
# only spaces has no token; otherwise split on ' ' keeps empty tokens.
_TOKENS = """
WITH l AS (SELECT line_id, source_file, value, rtrim(value, ' ') AS r FROM corpus_lines),
t AS (SELECT line_id, source_file, unnest(string_split(r, ' ')) AS word,
             generate_subscripts(string_split(r, ' '), 1) AS position
      FROM l WHERE NOT (length(value) > 0 AND length(r) = 0))
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its 1-based position."""
    return words.tokenize(_lines(spark, data_dir))


TOKENIZE_LINES_SQL = _TOKENS + "SELECT line_id, CAST(position AS INTEGER) AS position, word FROM t"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated, case-sensitive word."""
    return words.word_count(_lines(spark, data_dir))


WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS count FROM t GROUP BY word"


def word_count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts as '(word,count)' lines, also written as text part files."""
    lines = written(words.pair_lines(words.word_count(_lines(spark, data_dir))))
    files.write_lines(lines, output_dir(spark, "word_count_pairs"))
    return lines


WORD_COUNT_PAIRS_SQL = _TOKENS + "SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM t GROUP BY word"


def word_count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of all text files in the folder ``path``, also saved as '(word,count)' lines.

    A line ends at a line feed, a carriage return or that pair; files are split
    among tasks, whatever their size.
    """
    counts = written(words.word_count(read_lines(spark, path)))
    files.write_lines(words.pair_lines(counts), output_dir(spark, "word_count_text_files"))
    return counts


def word_count_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with their share of all tokens and a stable rank."""
    return words.ranked(words.word_count(_lines(spark, data_dir)))


WORD_COUNT_RANKED_SQL = _TOKENS + """
, c AS (SELECT word, count(*) AS count FROM t GROUP BY word)
SELECT word, count, CAST(count AS DOUBLE) / CAST(sum(count) OVER () AS DOUBLE) AS share,
       CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM c
"""


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per source file."""
    return words.word_count_by(_lines(spark, data_dir), "source_file")


WORD_COUNT_BY_FILE_SQL = _TOKENS + "SELECT source_file, word, count(*) AS count FROM t GROUP BY source_file, word"


def corpus_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, empty and blank lines, tokens and characters per source file."""
    return words.corpus_shape(_lines(spark, data_dir))


CORPUS_SHAPE_SQL = """
WITH l AS (SELECT source_file, value, rtrim(value, ' ') AS r FROM corpus_lines)
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE length(value) = 0) AS n_empty,
       count(*) FILTER (WHERE length(value) > 0 AND length(r) = 0) AS n_blank,
       CAST(sum(CASE WHEN length(value) > 0 AND length(r) = 0 THEN 0 ELSE len(string_split(r, ' ')) END) AS BIGINT) AS n_tokens,
       CAST(sum(length(value)) AS BIGINT) AS n_chars
FROM l GROUP BY source_file
"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each text file apart from the rest of the collection."""
    return words.distinctive_words(_lines(spark, data_dir))


DISTINCTIVE_WORDS_SQL = _TOKENS + """
, c AS (SELECT source_file, word, count(*) AS count FROM t WHERE word <> '' GROUP BY 1, 2),
s AS (SELECT *, round(count * ln((SELECT count(DISTINCT source_file) FROM corpus_lines) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c),
r AS (SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score FROM s)
SELECT * FROM r WHERE rank <= 10
"""

# Words at or above 0.1% of all tokens; below 0.09% never returned; estimates within 1%.
WORD_SHARE, WORD_LOW_SHARE, WORD_REL_ERROR = 0.001, 0.0009, 0.01


def word_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words with estimated counts, from bounded per-task summaries."""
    k = sketches.k_for(WORD_SHARE, WORD_LOW_SHARE, WORD_REL_ERROR)
    tokens = words.words(_lines(spark, data_dir))
    hits = sketches.heavy_hitters(tokens, F.col("word"), F.lit(1.0), WORD_SHARE, k)
    return hits.select(F.col("key").alias("word"), F.col("estimate").alias("count_est"))
