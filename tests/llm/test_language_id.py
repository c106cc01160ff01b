"""Language identification on made-up languages, by accuracy on texts not learned from."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_id
from quarry.llm.language_id import identify_languages, ngram_counts

SCHEMA = "doc_id long, text string, lang string, count long, row string"
#: Syllables of three invented languages; the last one is written in two ways.
SOUNDS = {"xa": [["ka", "to", "mi", "ru"]], "xb": [["ke", "tö", "mü", "ra"]], "xc": [["bla", "stro", "gni"], ["шта", "гро", "бли"]]}


def made_up_rows(n):
    rng = random.Random(8)
    for i in range(n):
        lang = rng.choice([*SOUNDS, "xa", "xa"])
        sounds = rng.choice(SOUNDS[lang])
        yield i, " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))), lang, 0, ""


def test_languages_of_texts_not_learned_from(spark):
    rows = list(made_up_rows(900))
    odd = [(2000, None, "xa", 0, ""), (2001, "", "xb", 0, ""), (2002, "12 -- !?", "xc", 0, ""), (2003, rows[0][1], None, 0, ""), (None, rows[0][1], "xa", 0, ""), rows[0]]
    # A language that holds one text, and one text far longer than all others.
    odd += [(2008, "zzz qqq zzz", "xd", 0, ""), (2005, "zzz qqq", None, 0, ""), (2006, "ka to mi ru " * 300_000, None, 0, "")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(6)
    got = identify_languages(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows + odd)
    found = {r.doc_id: r for r in got}
    held = [r for r in rows if r[0] % 3 == 0]
    assert np.mean([found[i].lang_pred == lang for i, _, lang, *_ in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in got)
    assert [(found[i].lang_pred, found[i].score, found[i].rejected) for i in (2000, 2001, 2002)] == [("und", 0.0, True)] * 3
    assert (found[2005].lang_pred, found[2006].lang_pred) == ("xd", "xa")
    assert found[2003].lang_pred == found[None].lang_pred == found[0].lang_pred


def test_unlike_texts_are_rejected(spark):
    strange = (3000, "hjklw vwxz pqfjw " * 20, None, 0, "")
    got = {r.doc_id: r.rejected for r in identify_languages(spark.createDataFrame([*made_up_rows(400), strange], SCHEMA), F.lit(True)).collect()}
    assert got.pop(3000) and sum(got.values()) <= 4


def test_long_texts_count_whole(monkeypatch):
    text = "Ärger über 12 schöne Häuser; " * 50
    whole = ngram_counts(text)
    monkeypatch.setattr(language_id, "PIECE", 37)
    assert (ngram_counts(text) == whole).all()
    letters = b" ".join(["ärger über schöne häuser".encode()] * 50)
    assert whole.sum() == 3 * (len(letters) + 2) - 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, 0, ""), (2, None, "xa", 0, "")], SCHEMA)
    assert [tuple(r) for r in identify_languages(docs, F.lit(True)).orderBy("doc_id").collect()] == [(1, "und", 0.0, True), (2, "und", 0.0, True)]
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
