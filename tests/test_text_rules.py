"""Token rule, word-count files and corpus shape on small made-up lines."""

from __future__ import annotations

import glob
import os

from quarry.operators import words


def lines(spark, values, files=None):
    rows = [(i + 1, (files or ["f"] * len(values))[i], v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, value string")


def test_split_rule_matches_java_split(spark):
    df = lines(spark, ["a a b ", "b  c", "", "  "])
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 2}


def test_other_blanks_stay_inside_tokens(spark):
    df = lines(spark, ["x\ty", "x\u00a0y z", "  lead", "Caf\u00e9 Cafe\u0301"])
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    assert got == {"x\ty": 1, "x\u00a0y": 1, "z": 1, "": 2, "lead": 1, "Caf\u00e9": 1, "Cafe\u0301": 1}


def test_positions_are_one_based(spark):
    got = [(r["position"], r["word"]) for r in words.tokenize(lines(spark, [" a  b "])).orderBy("position").collect()]
    assert got == [(1, ""), (2, "a"), (3, ""), (4, "b")]


def test_ranked_ties_by_word(spark):
    df = lines(spark, ["b a", "a b c"])
    got = [(r["word"], r["count"], r["rank"]) for r in words.ranked(words.word_count(df)).orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_pair_lines_are_written(spark, scratch):
    df = lines(spark, ["x,y x", ""])
    out = os.path.join(scratch, "pairs")
    words.pair_lines(words.word_count(df)).write.text(out)
    written = sorted(line.rstrip("\n") for p in glob.glob(f"{out}/part-*") for line in open(p, encoding="utf-8"))
    assert written == ["(,1)", "(x,1)", "(x,y,1)"]


def test_corpus_shape_counts(spark):
    df = lines(spark, ["a b", "", "   ", "c "], files=["f1", "f1", "f1", "f2"])
    got = {r["source_file"]: r.asDict() for r in words.corpus_shape(df).collect()}
    assert got["f1"]["n_lines"] == 3 and got["f1"]["n_empty"] == 1 and got["f1"]["n_blank"] == 1
    assert got["f1"]["n_tokens"] == 3 and got["f1"]["n_chars"] == 6
    assert got["f2"]["n_tokens"] == 1


def java_split_on_space(value: str) -> list[str]:
    """Python model of Java's String.split(" "): trailing empty tokens dropped,
    an empty string gives one empty token, a string of only spaces gives none."""
    if value == "":
        return [""]
    parts = value.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_matches_a_python_model_on_the_corpus(spark, sf001):
    from collections import Counter

    from quarry.runtime import read_table

    corpus = read_table(spark, sf001, "corpus_lines")
    want = Counter(w for r in corpus.select("value").collect() for w in java_split_on_space(r["value"]))
    got = {r["word"]: r["count"] for r in words.word_count(corpus).collect()}
    assert got == dict(want)


def test_words_that_set_files_apart(spark):
    # Made-up lines of three files, one of them without any word.
    rows = [("a", "red red the"), ("a", "  blue"), ("b", "the blue the"), ("b", "zoo ant"), ("c", "   ")]
    got = words.distinctive_words(spark.createDataFrame(rows, "source_file string, value string"), k=3)
    found = {(r["source_file"], r["rank"]): (r["word"], r["count"], r["score"]) for r in got.collect()}
    once, twice = 1.098612, 0.405465  # ln 3 and ln 1.5
    assert found == {("a", 1): ("red", 2, 2.197225), ("a", 2): ("blue", 1, twice), ("a", 3): ("the", 1, twice),
                     ("b", 1): ("ant", 1, once), ("b", 2): ("zoo", 1, once), ("b", 3): ("the", 2, 0.81093)}
