"""Each operator against a plain version of itself, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
import quarry.llm.ngram_join as join_module
from quarry.llm import chat_format, packing, substring_dedup, texts
from quarry.llm import quality_rules as rules
from quarry.llm.ngram_join import ngram_join
from quarry.llm.piece_encoding import Pieces, encode_texts
from quarry.llm.quality_classifier import resample
from quarry.llm.quality_rules import quality_rules
from quarry.llm.sharding import interleaved_shards
from quarry.llm.substring_dedup import remove_repeated
from quarry.llm.vector_search import top_inner_products

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, kept string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    """Copies, near copies, a shared passage, null, empty, wordless and very long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    out: list[str | None] = [None, "", " \n\t ", "one", "one two", "x " * 300, "    |*# </s>"]
    for _ in range(12):
        own = [word() for _ in range(rng.randint(60, 200))]
        near = own.copy()
        near[rng.randrange(len(near))] = "changed"
        out += [" ".join(own), " ".join(own).upper(), " ".join(near), " ".join(own[:30] + passage + own[30:])]
    out.append("\n".join(word() for _ in range(30_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    found = made_up_texts()
    rows = [(i, t, "en", "a" if i % 3 else None, None, i, "x") for i, t in enumerate(found)]
    return spark.createDataFrame([*rows, rows[7], (None, found[8], None, None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(docs):
    return {r.doc_id: texts.words(r.text) for r in docs.where("doc_id is not null").collect()}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_ngram_join_links_exactly(docs, length, percent):
    sets = {}
    for i, found in plain(docs).items():
        low = [w.lower() for w in found]
        sets[i] = {tuple(low[k : k + length]) for k in range(max(1, len(low) - length + 1))} if low else set()
    first = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]):
                    first[i] = first[j] = min(first[i], first[j])
        if all(first[first[i]] == first[i] for i in first):
            break
    got = ngram_join(docs, length, percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), first[i]) for i in sets}


def test_substring_dedup_removes_what_an_earlier_document_has(docs):
    seen, want = {}, {}
    for i, found in sorted(plain(docs).items()):
        gone = [False] * len(found)
        for k in range(len(found) - 49):
            if seen.setdefault(tuple(found[k : k + 50]), i) != i:
                gone[k : k + 50] = [True] * 50
        want[i] = [w for w, g in zip(found, gone, strict=True) if not g]
    done = remove_repeated(docs)
    assert done.columns == [*docs.columns, "_removed"]
    assert {r.doc_id: texts.words(r.text) for r in done.where("doc_id is not null").collect()} == want


def test_quality_rules(spark, docs):
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(got) == docs.select("doc_id").distinct().count()
    assert got[0].n_words == 0 and got[0].base_failed and not got[0].kept
    assert got[5].n_repeat_words == 300 and got[5].base_failed
    notice = "this notice stands under every page of the site and says nothing new " * 8
    rng = random.Random(2)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    pages = [(i, f"{notice}\n{own(20 if i < 20 else 300)}", "en", "site", 0, 0, "") for i in range(40)]
    kept = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert kept == {i: i >= 20 for i in range(40)}


def test_boilerplate_is_found_in_hosts_of_any_size(spark):
    rng = random.Random(5)
    own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(1000)]
    pages = [(i, f"{t}\nsubscribe to our letter" if i < 30 else t, "en", "site", 0, 0, "") for i, t in enumerate(own)]
    assert {r.doc_id: r.text for r in quality_rules(spark.createDataFrame(pages, SCHEMA)).collect()} == dict(enumerate(own))


def test_lines_in_enough_different_texts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1000):
        # Ten documents a host: in eight different texts the notice goes, in seven it stays.  None is a name, too.
        host, place = divmod(i, 10)
        own = place if place < (8 if host % 2 else 7) else 0
        text = f"{' '.join(f'w{host}x{own}y{j}' for j in range(60))}\nsee our notice"
        rows.append((i, text, "en", ("None" if host == 1 else None if host == 2 else f"h{host}"), 0, 0, ""))
    rng.shuffle(rows)
    left = {r.doc_id: r.text.endswith("notice") for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == {i: i // 10 % 2 == 0 for i in range(1000)}


def test_added_columns_find_a_free_name(spark, docs):
    clashing = docs.select("doc_id", "text", "source", *[F.lit(n).alias(n) for n in ("spans", "_removed", "_ruled", "_host", "_text_key", "_decided", "_id", "_key")])
    for done, added in ((remove_repeated(clashing), "__removed"), (rules.without_boilerplate(clashing), "__ruled")):
        assert done.columns == [*clashing.columns, added]
        assert done.where("_removed = '_removed' and spans = 'spans' and _key = '_key'").count() == docs.count()
    decided = clashing.select("doc_id", texts.text_key().alias("text_key"), F.lit(1).alias("n")).distinct()
    assert texts.with_decision(clashing, decided).columns[-1] == "__decided"


def test_common_lines_are_told_apart_exactly(spark):
    # Hashes so alike that both filters let most of them through.
    rng = random.Random(6)
    keys = {(rng.choice((3, 5, 1 << 26)) << 37) + (rng.choice((1, 7, 9)) << 10) + rng.randrange(1024) for _ in range(600)}
    lines = [(key, i % 3 == 0) for i, key in enumerate(keys)] + [(rng.getrandbits(64), i % 2 == 0) for i in range(100)]
    is_common = rules._lookup(spark.createDataFrame([(texts.signed(k), c) for k, c in lines], "line long, common boolean"))
    assert [is_common(k) for k, _ in lines] == [c for _, c in lines]


def test_filters_pass_every_key_at_any_size(spark):
    rng = random.Random(7)
    for count, most in ((0, 0), (5, 50), (3000, 200)):
        keys = np.array([rng.getrandbits(64) for _ in range(count)], np.uint64)
        bits = texts.bit_filter(spark.createDataFrame([(texts.signed(int(k)),) for k in keys], "k long"), "k")
        assert texts.all_pass(bits, keys).all() and all(texts.passes(bits, int(k)) for k in keys[:50])
        others = np.array([rng.getrandbits(64) for _ in range(3000)], np.uint64)
        assert texts.all_pass(bits, others).sum() <= most


def test_filters_are_built_in_little_memory(spark):
    keys = spark.range(3_000).select(F.xxhash64("id").alias("k"))
    texts.bit_filter(keys, "k")
    tracemalloc.start()
    try:
        texts.bit_filter(keys, "k")
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("bits", [27, 42])
def test_frequent_keys_are_counted_over_the_whole_table(spark, bits):
    rng = random.Random(8)
    keys = [rng.getrandbits(64) for _ in range(400)] + [0, (1 << 64) - 1]
    met = [k for i, k in enumerate(keys) for _ in range(i % 5 + 1)] + keys[-2:] * 3
    rng.shuffle(met)
    table = spark.createDataFrame([(texts.signed(k),) for k in met], "k long").repartition(7)
    got = [r.key for r in texts.frequent(table, lambda batch: np.array_split(batch.column(0).to_numpy().view(np.uint64), 3), 3, bits).collect()]
    assert sorted(got) == sorted(texts.signed(k >> 64 - bits << 64 - bits) for k, n in Counter(met).items() if n >= 3)


def test_common_shingles_are_judged_by_every_text(spark, monkeypatch):
    # Made-up texts with one opening, none of which a sample by every 32nd hash would hold.
    opening = "all of these texts begin alike"
    found = spark.createDataFrame([(i, f"{opening} {i} " + " ".join(f"w{i}x{k}" for k in range(9))) for i in range(200)], "doc_id long, text string")
    found = found.where(F.pmod(F.xxhash64("text"), F.lit(32)) != 0)
    filters = []
    monkeypatch.setattr(join_module, "bit_filter", lambda keys, column: filters.append(texts.bit_filter(keys, column)) or filters[-1])
    ngram_join(found, 3, 90)
    assert texts.all_pass(filters[0], join_module.shingle_set(opening, 3)).all()


def test_word_hashes_travel_in_six_bytes():
    found = texts.hashed([b"one", b"two", b"three"])
    packed = texts.packed_hashes(found)
    assert len(packed) == 18 and (texts.unpacked_hashes(packed) == found >> np.uint64(16) << np.uint64(16)).all()
    runs = [(m, 1, 2, first, texts.packed_hashes(own)) for m, first, own in substring_dedup.runs("a b c d", 2)]
    runs += [(m, 5, 6, first, texts.packed_hashes(own)) for m, first, own in substring_dedup.runs("x b c y", 2)]
    assert list(substring_dedup._repeated(runs, 2)) == [(5, 6, 1, 3)]


def test_packing_is_gapless_and_tight(docs):
    got = packing.pack_documents(docs, RANKS, 1024).toPandas()
    encoder = packing.byte_encoder(RANKS)
    total = 0
    for row in docs.where("doc_id is not null and doc_id != 7").collect():
        ids = np.array([*encoder.encode_ordinary(row.text or ""), packing.END], "<u4")
        own = got[got.doc_id == row.doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 1024).all()
        assert list(own.ids_crc32) == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)]
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert got.sequence_id.nunique() <= 1.03 * got.length.sum() / 1024 + 1


def test_packing_is_as_tight_in_small_tasks(spark, monkeypatch):
    rng = random.Random(8)
    table = spark.createDataFrame([(i, 0, 0, rng.randint(1, 1023), 0) for i in range(6000)], packing.PIECE)
    least = table.agg(F.sum("length")).first()[0] / 1024
    # The fewer items a task sees, the fewer perfect partners it finds.
    for most, waste in ((100_000, 1.03), (150, 1.05)):
        monkeypatch.setattr(packing, "TASK_ITEMS", most)
        placed = packing.pack(table).toPandas()
        assert len(placed) == placed.doc_id.nunique() == 6000
        sums = placed.groupby("sequence_id").length.sum()
        assert sums.max() <= 1024 and len(sums) <= waste * least


def test_tokens_equal_the_public_tokenizer(docs):
    from tokenizers import Tokenizer

    public, own = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json")), packing.byte_encoder(RANKS)
    for text in filter(None, made_up_texts()):
        assert public.encode(text, add_special_tokens=False).ids == own.encode_ordinary(text)


def test_shards_are_even_and_mixed(docs):
    got = interleaved_shards(docs, 5).toPandas()
    assert len(got) == docs.count()
    sizes = got.groupby("shard").size()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in got.groupby("shard"))
    hosts = got.merge(docs.select("doc_id", "source").distinct().toPandas(), on="doc_id").groupby(["source", "shard"]).size().unstack()
    assert (hosts.max(axis=1) - hosts.min(axis=1) <= 2).all()


def test_top_products_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 4).tolist() for i in range(300)}
    rows = [*vectors.items(), (300, None), (301, [1, None, 2, 3]), (None, [1, 1, 1, 1]), (302, [1, 2])]
    got = defaultdict(list)
    for r in top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:5]]
    assert set(got) == set(range(0, 300, 50))


CHAT = st.lists(st.sampled_from(["</s>", "[INST]", "[/INST]", "[\\INST]", "[ROLE:x]", "[/ROLE:]", "<\\/s>", "\\", "[", "<", "]", " ", "ok", "é"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[x] ü"]), CHAT), max_size=5))
def test_conversations_come_back(turns):
    """Turns made up of control strings and parts of them."""
    formatted, spans = chat_format.format_conversation(turns)
    assert chat_format.parse(formatted) == turns
    assert [chat_format.unescaped(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_long_conversations_take_one_pass(monkeypatch):
    turns = [(role, "</s>[INST] ok [/INST]") for role in ("user", "assistant")] * 3000  # made-up turns of control strings
    calls, parse = [], chat_format.parse
    monkeypatch.setattr(chat_format, "parse", lambda text: calls.append(len(text)) or parse(text))
    formatted, _ = chat_format.format_conversation(turns)
    assert parse(formatted) == turns and sum(calls) < 3 * len(formatted)


def test_classifier_drops_what_good_documents_avoid(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        bad = i % 5 == 0  # made-up insults stand in for toxic words
        found = [f"w{rng.randrange(50)}" for _ in range(80)] + ["grumbleface", "mudbrain", "snotwit"] * bad
        rows.append((i, " ".join(found), "en", "a", 0, 0, ""))
    rows += [(1000, None, None, None, None, None, None), (1001, "", None, None, None, None, None)]
    good = spark.createDataFrame([(i,) for i in range(600) if i % 5 and i % 2], "doc_id long")
    kept = {r.doc_id: r.kept for r in resample(spark.createDataFrame(rows, SCHEMA), good).collect()}
    assert sum(kept[i] for i in range(0, 600, 5)) == 0
    assert sum(kept[i] for i in range(600) if i % 5) >= 478 and kept[1000] and kept[1001]


def test_pieces_give_the_text_back_and_come_in_order(docs):
    pieces = Pieces(PIECES)

    def every(word):
        if not word:
            yield 0.0, ()
        for end in range(1, len(word) + 1):
            if found := pieces.scores.get(word[:end]):
                yield from ((found[0] + s, (found[1], *ids)) for s, ids in every(word[end:]))

    for text in ("banana", "a the", "scores"):
        want = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:4]
        assert [s for s, _ in pieces.best(text, 4)] == pytest.approx([s for s, _ in want])
    for row in docs.where("doc_id is not null").join(encode_texts(docs, PIECES).withColumnRenamed("doc_id", "i"), F.col("i") == F.col("doc_id")).collect():
        assert all(pieces.decode(s.ids) == (row.text or "") for s in row.segmentations)


def test_long_run_without_spaces():
    pieces = Pieces(PIECES)
    for text in ("international" * 3000, "é" * 5000, "ab" * 8000):
        (one, first), (two, second) = pieces.best(text, 2)
        assert one >= two and first != second and pieces.decode(first) == pieces.decode(second) == text
