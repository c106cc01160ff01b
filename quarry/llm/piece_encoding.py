"""Encoding texts as vocabulary pieces and back, with the best few segmentations of each.

A piece's probability falls with its rank in the vocabulary file, which lists
pieces by how early they were found worth merging.  The best segmentations of a
text are those with the highest product.  A forward pass finds the best score of
every prefix; these are exact estimates of what a search from the end still has
to gain, so an A-star search backwards meets segmentations in order of score and
never expands one that is not needed.

Between two characters that stand together in no piece, every segmentation has a
cut.  The runs between such cuts are searched by themselves, each once for all its
occurrences, and the best segmentations of a text differ only in the few words with
the closest runners-up.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import add, itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.llm.texts import batched, rows, text_key

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words, and runs within words, whose segmentations a task remembers.
REMEMBERED = 150_000
#: Scores are added as whole numbers of this fraction, so equally good paths tie whatever the order of their pieces.
UNIT = 1 << 40
#: Tuples throughout: Python's garbage collector need not look through those it has seen.
Found = tuple[tuple[float, tuple[int, ...]], ...]


class Pieces:
    """A vocabulary of pieces with the log10 probability of each."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        # Shares of 1/(rank + 10), a byte that spells out another character counting as the last rank.
        total = math.log10(sum(1 / (r + 10) for r in range(len(usual) + 256)))
        self.scores = {model.id_to_piece(i): (-math.log10(r + 10) - total, i) for r, i in enumerate(usual)}
        self.byte_score = round((-math.log10(len(usual) + 10) - total) * UNIT)
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece, (score, i) in self.scores.items():
            self.matches.add_word(piece, (round(score * UNIT), len(piece), (i,)))
        self.matches.make_automaton()
        self.text = {i: p.encode() for p, (_, i) in self.scores.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.pairs = {a + b for piece in self.scores for a, b in zip(piece, piece[1:])}
        self.known: dict[str, Found] = {}
        self.runs: dict[str, Found] = {}

    def segment(self, word: str, n: int) -> Found:
        """The ``n`` best segmentations of ``word``, put together from those of its runs."""
        if self.pairs.issuperset(map(add, word, word[1:])):
            return self.run(word, n)
        out = [(0.0, ())]
        start = 0
        for end, pair in enumerate(map(add, word, word[1:] + " "), 1):
            if end == len(word) or pair not in self.pairs:
                found = self.run(word[start:end], n)
                out = [(a + b, left + right) for a, left in out for b, right in found]
                if len(out) > n:
                    out = sorted(out, reverse=True)[:n]
                start = end
        return tuple(sorted(out, reverse=True))

    def run(self, run: str, n: int) -> Found:
        found = self.runs.get(run)
        if found is None:
            found = self.runs[run] = self.search(run, n)
        return found

    def search(self, word: str, n: int) -> Found:
        """The ``n`` best segmentations of ``word``: (log10 probability, ids), best first.

        Each of them is a chain of links, so a long run costs no copies, and of the
        paths that reach a place only the first ``n`` can be among the best.
        """
        size = len(word)
        edges: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in word]
        for last, piece in self.matches.iter(word):
            edges[last].append(piece)
        ahead = [0]
        for last, own in enumerate(edges):
            if not own or own[-1][1] != 1:
                spelled = tuple(self.byte_ids[b] for b in word[last].encode("utf-8", "replace"))
                own.append((self.byte_score * len(spelled), 1, spelled))
            ahead.append(max([score + ahead[last + 1 - length] for score, length, _ in own]))
        # Entries of the heap stand for different segmentations, so their best scores so far bound the result.
        out, number, left, bound = [], 0, [n] * (size + 1), [ahead[size]]
        heap: list[tuple] = [(-ahead[size], size, 0, 0, None)]
        while heap:
            best, end, _, score, path = heapq.heappop(heap)
            if not left[end]:
                continue
            left[end] -= 1
            if not end:
                ids: list[int] = []
                out.append((score / UNIT, ids))
                while path:
                    piece, path = path
                    ids += piece
                if len(out) == n:
                    break
                continue
            same = -best
            for own, length, piece in edges[end - 1]:
                start = end - length
                found = score + own + ahead[start]
                if found == same:
                    same = None  # this segmentation goes on; others that are as good are new
                elif len(bound) < n:
                    insort(bound, found)
                elif found > bound[0]:
                    bound[0] = found
                    bound.sort()
                else:
                    continue
                number += 1
                heapq.heappush(heap, (-found, start, number, score + own, (piece, path)))
        return tuple((score, tuple(ids)) for score, ids in out)

    def best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a whole text."""
        for memory in (self.known, self.runs):
            if len(memory) > REMEMBERED:
                memory.clear()
        known = self.known
        found = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        for word in set(found).difference(known):
            known[word] = self.segment(word, n)
        words = [known[word] for word in found]
        firsts = [w[0] for w in words]
        score = sum(map(itemgetter(0), firsts))
        close = heapq.nsmallest(n - 1, [(w[0][0] - w[1][0], i) for i, w in enumerate(words) if len(w) > 1])
        # Every choice that could be among the n best swaps only these words.
        choices: list[tuple[float, dict[int, int]]] = [(0.0, {})]
        for _, i in close:
            more = [(lost + words[i][0][0] - s, swaps | {i: k}) for lost, swaps in choices for k, (s, _) in enumerate(words[i]) if k]
            choices = heapq.nsmallest(n, choices + more, key=itemgetter(0))
        out = []
        for lost, swaps in choices:
            chosen = firsts.copy()
            for i, k in swaps.items():
                chosen[i] = words[i][k]
            out.append((score - lost, list(chain.from_iterable(map(itemgetter(1), chosen)))))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text that any of its segmentations stands for."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    """The vocabulary in ``path``; a worker keeps it, and the words it has met, for its next tasks."""
    return Pieces(path)


def encode_texts(docs: DataFrame, model_path: str, n: int = 2) -> DataFrame:
    """doc_id, text_key, segmentations (score, ids), best first, ``n`` at most.

    Null and empty texts have one segmentation without ids.  The character that
    stands for a space in the vocabulary comes back as a space.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        found = ((doc_id, key, [{"score": s, "ids": ids} for s, ids in pieces.best(text or "", n)]) for doc_id, text, key in rows(batches))
        one = pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int32()))])
        return batched(found, pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("segmentations", pa.list_(one))]), 500)

    return docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key")).mapInArrow(
        each, "doc_id long, text_key long, segmentations array<struct<score:double,ids:array<int>>>"
    )


def decode_texts(encoded: DataFrame, ids: str, model_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that the ids in column ``ids`` stand for."""
    at = encoded.columns.index(ids)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        for batch in batches:
            texts = pa.array(map(pieces.decode, batch.column(at).to_pylist()), pa.string())
            yield pa.record_batch([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
