"""Rules that reject poor documents, from figures of each text and of its host.

Lines that many documents of one host carry (menus, notices, footers) are
not content.  The rules count, for each normalised line, in how many documents
of a host it stands, take the lines above the limit out, and reject documents of
which too little is left.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quarry.llm.texts import FILTER_BITS, all_pass, batched, bit_filter, free_name, hashed, passes, rows, signed, spans_hashed, stored, text_key, words

SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\r\v\f"
#: A line is a host's boilerplate from this many documents and different texts on.
LEAST_DOCS, LEAST_TEXTS = 10, 8
COUNTS = ["text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words"]
VERDICTS = ["base_failed", "kept"]
RULED = pa.struct([*[(c, pa.int64()) for c in COUNTS], *[(c, pa.bool_()) for c in VERDICTS]])


def line_hash(host: str | None, line: str) -> int:
    """Hash of a host's line, without regard to case, digits and white space."""
    normal = " ".join(re.sub(r"\d+", "0", line.lower()).split())
    own = "" if host is None else f"+{host}"  # no host has the key of a missing one
    return xxhash.xxh3_64_intdigest(f"{own}\n{normal}".encode("utf-8", "replace"))


def text_figures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text."""
    text = text or ""
    found = words(text)
    lines = [x for x in text.split("\n") if x.strip(BLANK)]
    triples = spans_hashed(hashed(found), 3)
    repeated = np.zeros(len(found), bool)
    if len(triples):
        _, which, counts = np.unique(triples, return_inverse=True, return_counts=True)
        again = np.flatnonzero(counts[which] > 1)
        for i in range(3):
            repeated[again + i] = True
    return (
        len(found), len(text) - sum(text.count(c) for c in BLANK), sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)), int(repeated.sum()),
    )


def without_boilerplate(docs: DataFrame, host: str = "source", left_percent: int = 30) -> DataFrame:
    """Take boilerplate lines out of every text and judge the documents.

    Takes doc_id, text and the column named by ``host``.  A line is boilerplate
    if at least ``LEAST_DOCS`` documents of its host have it, however large the
    host is, in at least ``LEAST_TEXTS`` different texts, so that copies of one
    document don't make their own lines look like boilerplate.  A document is
    rejected if it has under 50 words, if over half of its words lie in repeated three-word
    windows, or if fewer than ``left_percent`` % of its words are left without
    boilerplate.  Null texts count as empty and are rejected; a null host is a
    host of its own; repeated rows get a row each.

    Returns the columns of ``docs``, with the text that is left, and a last struct
    column, ``_ruled`` or a free name like it: text_key (of the whole text), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_boilerplate_words, base_failed, kept.  All
    counts but n_boilerplate_words are of the whole text.
    """
    keyed = [text_key().alias(free_name(docs, "_text_key")), F.col(host).cast("string").alias(free_name(docs, "_host"))]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            # Documents and up to LEAST_TEXTS different texts of each line; more would change no verdict.
            seen: dict[int, tuple[int, tuple]] = {}
            for text, key, name in rows(batches):
                for line in {line_hash(name, x) for x in (text or "").split("\n") if x.strip(BLANK)}:
                    n, keys = seen.get(line, (0, ()))
                    seen[line] = n + 1, keys if key in keys or len(keys) == LEAST_TEXTS else (*keys, key)
                if len(seen) > 200_000:
                    yield from ((signed(line), *found) for line, found in seen.items())
                    seen.clear()
            yield from ((signed(line), *found) for line, found in seen.items())

        return batched(each(), pa.schema([("line", pa.int64()), ("n", pa.int64()), ("texts", pa.list_(pa.int64()))]))

    often = (F.sum("n") >= LEAST_DOCS) & (F.size(F.array_distinct(F.flatten(F.collect_list("texts")))) >= LEAST_TEXTS)
    counted = docs.select("text", *keyed).mapInArrow(count, "line long, n long, texts array<long>")
    common = _lookup(stored(counted.groupBy("line").agg(often.alias("common"))))
    columns, added = docs.columns, free_name(docs, "_ruled")
    at = columns.index("text")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                *own, keys, names = batch.columns
                left, ruled = [], []
                for text, key, name in zip(own[at].to_pylist(), keys.to_pylist(), names.to_pylist(), strict=True):
                    figures = text_figures(text)
                    text, n_gone = _cut(text, name, common)
                    n, n_repeat = figures[0], figures[-1]
                    failed = n < 50 or 100 * n_repeat > 50 * n
                    left.append(text)
                    ruled.append(dict(zip(RULED.names, (key, *figures, n_gone, failed, not failed and 100 * (n - n_gone) >= left_percent * n), strict=True)))
                own[at] = pa.array(left, pa.string())
                yield pa.record_batch([*own, pa.array(ruled, RULED)], names=[*columns, added])

    ruled = StructType([*[StructField(c, LongType()) for c in COUNTS], *[StructField(c, BooleanType()) for c in VERDICTS]])
    schema = StructType([*docs.schema.fields, StructField(added, ruled)])
    return docs.select(*[docs[c] for c in columns], *keyed).mapInArrow(judge, schema)


def _lookup(lines: DataFrame) -> Callable[[int], bool]:
    """Tells exactly which hashes of ``lines`` (line, common) are common, in little memory.

    One filter passes the common lines and a few others, a second one, on other
    bits, those others and very few common lines, which are listed.
    """
    context = lines.sparkSession.sparkContext
    common = lines.where("common").select("line")

    def passed(table: DataFrame, bits: Broadcast, shift: int) -> DataFrame:
        def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_numpy().view(np.uint64) << np.uint64(shift)
                yield batch.filter(pa.array(all_pass(bits.value, keys)))

        return table.mapInArrow(each, "line long")

    first = context.broadcast(bit_filter(common, "line"))
    others = passed(lines.where("not common").select("line"), first, 0)
    second = context.broadcast(bit_filter(others.select(F.shiftleft("line", FILTER_BITS).alias("line")), "line"))
    listed = context.broadcast(set(passed(common, second, FILTER_BITS).toArrow()["line"].to_pylist()))

    def is_common(key: int) -> bool:
        if not passes(first.value, key):
            return False
        return not passes(second.value, key << FILTER_BITS & (1 << 64) - 1) or signed(key) in listed.value

    return is_common


def _cut(text: str | None, host: str | None, common: Callable[[int], bool]) -> tuple[str | None, int]:
    """A text without its host's common lines, and how many words they had."""
    if text is None:
        return None, 0
    left, n_words = [], 0
    for line in text.split("\n"):
        if line.strip(BLANK) and common(line_hash(host, line)):
            n_words += len(words(line))
        else:
            left.append(line)
    return "\n".join(left), n_words


def quality_rules(docs: DataFrame, host: str = "source", left_percent: int = 30) -> DataFrame:
    """doc_id, the figures and verdict of ``without_boilerplate``, and the text that is left."""
    ruled = without_boilerplate(docs.select("doc_id", "text", host), host, left_percent)
    return ruled.select(F.col("doc_id").cast("long").alias("doc_id"), f"{ruled.columns[-1]}.*", "text")
