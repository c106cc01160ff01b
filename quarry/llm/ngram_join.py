"""Jaccard self-join of texts on word shingles, exact, through prefix trees.

How it stays exact without comparing all pairs:

1. Two sets with a Jaccard similarity of at least ``t`` differ in at most
   ``(a + b)(1 - t)/(1 + t)`` shingles.  Cut the space of shingle hashes into
   more parts than that, and at least one part is equal in both sets.  Each
   text therefore announces a signature of every part; texts that share one
   are candidates.  A passage that many texts share does not make them
   candidates, since a part must agree as a whole.
   Most texts must agree with a partner in many parts, and those with fewer
   shared signatures than that are out before any set has moved.
2. Candidates are tied into candidate groups.  Equal sets travel once.
3. In a group, the sets are ordered by how common a shingle is there and laid
   into a prefix tree.  Each set walks the tree once; texts below a node share
   its overlap so far, and a subtree is left as soon as the shingles still to
   come cannot reach the required overlap, or all its texts are already tied
   to the one that walks.

Groups beyond ``BLOCK_SHINGLES`` are cut by the size of their sets, and sizes still
beyond it into blocks of which every two meet in a task of their own, so no task
grows with a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import components
from quarry.llm.texts import FILTER_BITS, all_pass, batched, bit_filter, frequent, groups, hashed, mixed, packed_hashes, rows, spans_hashed, text_key, unpacked_hashes, words
from quarry.runtime import checkpoint, shuffle_partitions

BLOCK_SHINGLES = 3_000_000
#: Shingles count as common if one text in ``COMMON`` has them, and ``COMMON_TEXTS`` at least.
#: This only steers which texts become candidates; it never changes a result.
COMMON, COMMON_TEXTS = 1 << 14, 128


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``length`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    found = hashed(words(text, lower=True))
    return np.unique(spans_hashed(found, min(length, len(found)))) if len(found) else found


def _parts(size: int, percent: int) -> int:
    """Parts for pairs whose larger set has ``size`` shingles: a power of two above their differences."""
    return 1 << (2 * size * (100 - percent) // (100 + percent)).bit_length()


def signatures(found: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, int]:
    """Signatures of which two sets at ``percent`` similarity share at least one.

    ``common`` marks shingles that very many texts have.  Left out of the parts,
    they cannot make texts candidates that share nothing else.  A text with
    little besides also announces the parts of its whole set; if two sets agree in
    empty parts alone, both do.  Also returns how many signatures the text shares
    at least with any partner.
    """
    size = len(found)
    if not size:
        return found, 0
    largest = 100 * size // percent  # of any partner
    differ = (size + largest) * (100 - percent) // (100 + percent)
    out, least = [], size
    for parts in {_parts(size, percent), _parts(largest, percent)}:
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts if parts > 1 else 0)
        for kind, own in enumerate((found[~common], found)):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(own), dtype=np.uint64)])
            at = np.concatenate([[0], np.searchsorted(own, edges), [len(own)]])
            names = np.arange(parts, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(2 * parts + kind)
            signs, empty = mixed(sums[at[1:]] - sums[at[:-1]] + names), at[1:] == at[:-1]
            out.append(signs[~empty])
            least = min(least, max(1, parts - differ - int(empty.sum())))
            if empty.sum() < parts - differ:
                break
            if kind:
                out.append(signs[empty])
    return np.unique(np.concatenate(out)), least


def overlapping(sets: dict[int, np.ndarray], percent: int) -> dict[int, np.ndarray]:
    """The sets that share enough with the others together to be linked with one of them."""
    while sets:
        sizes = np.array([len(s) for s in sets.values()])
        found, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        again = counts > 1
        shared = np.array([again[np.searchsorted(found, s)].sum() for s in sets.values()])
        # A partner has at least percent % as many, all of them shared.
        enough = 100 * shared >= percent * sizes
        if enough.all():
            break
        sets = {name: s for (name, s), stays in zip(sets.items(), enough.tolist(), strict=True) if stays}
    return sets


class PrefixTree:
    """Distinct sets in a common order of their elements; nodes are made when first walked."""

    def __init__(self, sets: list[np.ndarray]):
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        rank = np.empty(len(counts), np.int32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
        ranked = [np.sort(rank[np.searchsorted(found, s)]) for s in sets]
        self.order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
        self.seqs = [ranked[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.seqs])
        self.member = np.zeros(len(counts), bool)
        self.label = np.arange(len(sets))
        self.root = self._node(0, len(sets), 0)

    def _node(self, low: int, high: int, depth: int) -> list:
        """[first, last + 1, depth, end of the shared run, least size, most size, children]"""
        a, b = self.seqs[low], self.seqs[high - 1]
        most = min(len(a), len(b))
        apart = np.flatnonzero(a[depth:most] != b[depth:most])
        end = depth + int(apart[0]) if len(apart) else most
        return [low, high, depth, end, self.sizes[low:high].min(), self.sizes[low:high].max(), None]

    def _children(self, node: list) -> list:
        if node[6] is None:
            low, high, _, end = node[:4]
            node[6] = []
            if high - low > 1:
                nexts = np.array([self.seqs[i][end] if len(self.seqs[i]) > end else -1 for i in range(low, high)])
                cuts = [0, *(np.flatnonzero(np.diff(nexts)) + 1), high - low]
                node[6] = [self._node(low + x, low + y, end) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
        return node[6]

    def tie(self, percent: int) -> np.ndarray:
        """A label for each set, equal for those that links of at least ``percent`` connect."""
        for i, own in enumerate(self.seqs):
            size = len(own)
            self.member[own] = True
            stack = [(self.root, 0)]
            while stack:
                node, overlap = stack.pop()
                low, high, depth, end, least, most, _ = node
                if low >= i or (self.label[low : min(high, i)] == self.label[i]).all():
                    continue
                run = self.seqs[low][depth:end]
                overlap += int(self.member[run].sum())
                left = size - int(np.searchsorted(own, run[-1], "right")) if len(run) else size
                needed = -(-percent * (size + int(least)) // (100 + percent))
                if overlap + min(left, int(most) - end) < needed:
                    continue
                if high - low == 1:
                    self.label[self.label == self.label[low]] = self.label[i]
                else:
                    stack.extend((child, overlap) for child in self._children(node))
            self.member[own] = False
        out = np.empty(len(self.seqs), np.int64)
        out[self.order] = self.label
        return out


def ngram_join(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by links of at least ``percent`` % Jaccard similarity.

    Takes doc_id and text; other columns are ignored.  Returns one row per input
    row: doc_id, text_key (tells apart rows that repeat a doc_id), n_shingles,
    component_id (smallest doc_id of the group, the row's own included) and
    is_first (this text stands for its group).  Texts that are null or have no
    word have no shingles, link with nothing and stand for themselves.  Equal
    texts, ties and repeated rows fall into one group; rows without a doc_id
    take part but never name a group that has one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (shingle_set(text, length) for (text,) in rows([batch]))

    often = frequent(docs.select("text"), shingles, max(COMMON_TEXTS, docs.count() // COMMON), FILTER_BITS)
    common = spark.sparkContext.broadcast(bit_filter(often, "key"))

    def announce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for doc_id, text, key in rows(batches):
                found = shingle_set(text, length)
                name = xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None
                signs, least = signatures(found, percent, all_pass(common.value, found))
                yield doc_id, key, len(found), name, least, signs.view(np.int64)

        return batched(each(), pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("name", pa.int64()), ("least", pa.int32()), ("signatures", pa.list_(pa.int64()))]), 2_000)

    known = checkpoint(
        docs.withColumn("text_key", text_key()).mapInArrow(
            announce, "doc_id long, text_key long, n_shingles long, name long, least int, signatures array<long>"
        )
    )
    distinct = known.where("name is not null").groupBy("name").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("of"), F.first("n_shingles").alias("n_shingles")
    )

    def live(bits: np.ndarray) -> DataFrame:
        """name, signature of the texts that may still have a partner: enough signatures pass ``bits``."""
        shared = spark.sparkContext.broadcast(bits)

        def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, least, signs = (batch.column(i) for i in range(3))
                sizes, flat = np.diff(signs.offsets.to_numpy()), signs.flatten().to_numpy()
                of = np.repeat(np.arange(len(sizes)), sizes)
                stays = all_pass(shared.value, flat.view(np.uint64))
                stays &= (np.bincount(of[stays], minlength=len(sizes)) >= least.to_numpy())[of]
                yield pa.record_batch([pa.array(names.to_numpy()[of[stays]]), pa.array(flat[stays])], names=["name", "signature"])

        return known.where("name is not null").select("name", "least", "signatures").mapInArrow(each, "name long, signature long")

    # Only signatures met twice matter.  Texts with too few of those are out.
    announced = known.where("name is not null").select("signatures")
    bits = bit_filter(frequent(announced, lambda batch: [batch.column(0).flatten().to_numpy().view(np.uint64)], 2), "key")
    hubs = checkpoint(
        live(bits).groupBy("signature").agg(F.min("name").alias("hub"), F.max("name").alias("far")).where("hub != far").drop("far")
    )
    bits = bit_filter(hubs, "signature")
    near = components(live(bits).join(hubs, "signature").select(F.col("name").alias("a"), F.col("hub").alias("b")))

    # Where each candidate's set has to go: its group's only task, or, in large groups, those
    # for the sets of its size class and of the next ones, since linked sets differ little in size.
    near = near.withColumnRenamed("node", "name").join(distinct, "name")
    sums = near.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100.1 / percent)).cast("int")
    parted = checkpoint(
        near.join(sums, "component").withColumn(
            "part", F.explode(F.when(F.col("total") > BLOCK_SHINGLES, F.array(level, level + 1)).otherwise(F.array(F.lit(-1))))
        )
    )
    share = F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)  # two blocks that meet hold no more than one whole group may
    blocks = parted.groupBy("component", "part").agg(F.when(share <= 1, 1).otherwise(F.ceil(2 * share)).cast("int").alias("blocks"))
    placed = (
        parted.join(blocks, ["component", "part"])
        .withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
        .groupBy("name", "component", F.col("of.doc_id").alias("_id"), F.col("of.text_key").alias("_key"))
        .agg(F.collect_list(F.struct("part", "own", "blocks")).alias("places"))
    )
    # Only texts of candidates travel to the join.
    wanted = spark.sparkContext.broadcast(bit_filter(parted.select("of.text_key"), "text_key"))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(all_pass(wanted.value, batch.column(2).to_numpy().view(np.uint64))))

    texts = docs.withColumn("text_key", text_key()).mapInArrow(candidates, "doc_id long, text string, text_key long")
    fetched = texts.join(
        placed, texts["doc_id"].eqNullSafe(placed["_id"]) & (texts["text_key"] == placed["_key"])
    ).select("name", "component", "places", "text")

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for name, group, places, text in rows(batches):
                found = packed_hashes(shingle_set(text, length))
                for place in places:
                    own = place["own"]
                    for other in range(place["blocks"]):
                        yield group, place["part"], min(own, other), max(own, other), name, found

        return batched(each(), pa.schema([("component", pa.int64()), ("part", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("name", pa.int64()), ("found", pa.binary())]), 1_000)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for group in groups(batches, 4):
                sets = overlapping({row[4]: unpacked_hashes(row[5]) for row in group}, percent)
                group.clear()
                if len(sets) < 2:
                    continue
                names = list(sets)
                labels = PrefixTree(list(sets.values())).tie(percent)
                first: dict[int, int] = {}
                for name, label in zip(names, labels.tolist(), strict=True):
                    if (hub := first.setdefault(label, name)) != name:
                        yield name, hub

        return batched(each(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    tasks = ("component", "part", "low", "high")
    linked = components(
        fetched.mapInArrow(deal, "component long, part int, low int, high int, name long, found binary")
        .repartition(shuffle_partitions(spark), *tasks)
        .sortWithinPartitions(*tasks)
        .mapInArrow(link, "a long, b long")
    )
    grouped = distinct.join(linked.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    firsts = grouped.groupBy("component").agg(F.min("of").alias("first"))
    classes = grouped.select("name", "component").join(firsts, "component").select(F.col("name").alias("_name"), "first")
    return known.join(classes, known["name"] == classes["_name"], "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("_name").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("_name").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))).alias("is_first"),
    )
