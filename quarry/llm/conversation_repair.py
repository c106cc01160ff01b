"""Repair of broken conversations by the cheapest edits.

Well-formed conversations have the roles ``(s?(ua)+)?``: perhaps a system turn,
then user and assistant in turn.  Edits are Keep (free), Rerole to user or
assistant (1), Delete (2) and Insert an empty user or assistant turn (5); a
truncated turn that stays adds 5, and blank and repeated turns have to go.

What an edit costs depends on a turn's role and fault alone, so every
conversation is written as a word with a letter per turn.  The distinct words
form an acyclic automaton that shares suffixes: a node stands for one way to
end a conversation, and its cost and edits are found once for all conversations
that end so.  Words come sorted from their ends, so only the nodes of the
current word are held.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import batched, rows, stored

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States of the role grammar: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that the user or assistant turn due next leads to.
DUE = (USER, USER, ASSISTANT, USER)

#: Per state: cost to go, edits up to and with the one for this turn, state after it, place among the four by edits to go.
Node = list[tuple[int, str, int, int]]


def _ranked(best: list[tuple[int, str, int, int]]) -> Node:
    """Replace the place of what follows by the place of the whole.

    Edits end with the only one that is no insertion, so none is the start of
    another, and equal ones are told apart by what follows.
    """
    order = sorted({(edits, after) for _, edits, after, _ in best})
    return [(cost, edits, state, order.index((edits, after))) for cost, edits, after, state in best]


def end_node() -> Node:
    """No turn is left: an open exchange is closed by insertions."""
    return _ranked([(0, "", 0, START), (2 * INSERT, "II", 0, ASSISTANT), (INSERT, "I", 0, ASSISTANT), (0, "", 0, ASSISTANT)])


def node_before(letter: str, after: Node) -> Node:
    """The node for a turn with this letter followed by ``after``: the cheapest edits, the least of equal ones."""
    turn = []
    for state in range(4):
        ways = [(DELETE, "D", state)]
        if letter != "x":
            extra = TRUNCATED if letter.isupper() else 0
            ways.append((REROLE + extra, "R", DUE[state]))
            if letter.lower() == ("a" if state == USER else "u"):
                ways.append((extra, "K", DUE[state]))
            if letter.lower() == "s" and state == START:
                ways.append((extra, "K", SYSTEM))
        turn.append(min((cost + after[to][0], edit, after[to][3], to) for cost, edit, to in ways))
    best = []
    for state in range(4):
        ways, inserted = [], 0
        while inserted < 3:
            cost, edit, place, to = turn[state]
            ways.append((cost + INSERT * inserted, "I" * inserted + edit, place, to))
            state, inserted = DUE[state], inserted + 1
        best.append(min(ways))
    return _ranked(best)


def audits(endings: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Cost and edits for words that are given reversed and sorted."""
    nodes, previous = [end_node()], ""
    for ending in endings:
        del nodes[len(os.path.commonprefix([previous, ending])) + 1 :]
        for letter in ending[len(nodes) - 1 :]:
            nodes.append(node_before(letter, nodes[-1]))
        state, edits = START, []
        for node in reversed(nodes):
            _, own, state, _ = node[state]
            edits.append(own)
        yield ending, nodes[-1][START][0], "".join(edits)
        previous = ending


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns of a conversation in one partition, by number (nulls first), role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *[c for c in ("headed", "turn", "role", "text") if c in turns.columns])


def _plain(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)


def _signature(own: Iterable[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal and the reversed word of one conversation."""
    seen: set[bytes] = set()
    letters, first, last, distinct, illegal, before = [], None, None, 0, 0, None
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, turn, role, text in own:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        said, key = text.rstrip(SPACE), hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "replace")).digest()
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(key)
        letter = role[:1] if role[:1] in {"s", "u", "a"} else "o"
        illegal += before is not None and before + role[:1] not in {"su", "ua", "au"}
        before = role[:1]
        if fault:
            faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else "x"
        letters.append(letter)
    gaps = 0 if last is None else last - first + 1 - distinct
    return gaps, *faults.values(), illegal, "".join(reversed(letters))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    Takes conv_id, turn, role, text, a row per turn; other columns are ignored.
    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated
    (turns by their first fault), illegal (neighbours whose roles may not
    follow each other), cost and audit: the initials of the edits in order, of
    equally cheap ones the least.

    Turns follow their numbers, nulls first, equal numbers by role and text.
    Repeated rows are turns of their own, so the later ones are duplicates.
    Null roles and texts count as empty.  Rows without a conv_id form one
    conversation.  Turns stream through a task; it holds a digest and a letter
    for each turn of a conversation, never its texts.
    """
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *_signature(own)) for conv_id, own in groupby(rows(batches), itemgetter(0)))
        return batched(found, pa.schema([("conv_id", pa.int64()), *[(f, pa.int64()) for f in figures], ("ending", pa.string())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ending", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
        return batched(audits(r[0] for r in rows(batches)), schema, 5_000)

    signed = stored(_ordered(_plain(turns)).mapInArrow(read, f"conv_id long, {', '.join(f'{f} long' for f in figures)}, ending string"))
    words = signed.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    found = words.mapInArrow(search, "ending string, cost long, audit string")
    return signed.join(found, "ending").select("conv_id", *figures, "cost", "audit")


def _edited(own: Iterable[tuple]) -> Iterator[tuple]:
    """The repaired turns of one conversation, whose first row holds its edits."""
    conv_id, *_, audit = next(own := iter(own))
    length, place = len(audit) - audit.count("D"), 0
    for edit in audit:
        row = None if edit == "I" else next(own)
        if edit == "D":
            continue
        due = "user" if place % 2 == length % 2 else "assistant"
        yield conv_id, place, row[3] if edit == "K" else due, row[4] if row else "", edit
        place += 1


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after the edits of ``conversation_report``: conv_id, turn (from 0), role, text, edit.

    Rows of one conversation come together and in order.  Conversations of which
    no turn is left have no rows.
    """
    none = F.lit(None)
    heads = report.select("conv_id", F.lit(0).alias("headed"), none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), "audit")
    plain = _plain(turns).select("conv_id", F.lit(1).alias("headed"), "turn", "role", "text", none.cast("string").alias("audit"))

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = groupby(rows(batches), itemgetter(0))
        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
        return batched(chain.from_iterable(_edited(g) for _, g in own), schema, 5_000)

    return _ordered(heads.union(plain)).mapInArrow(edit, "conv_id long, turn long, role string, text string, edit string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256: the digest of ``role:text`` of all turns, joined by newlines.

    Takes what ``repaired_turns`` returns, in its order.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for conv_id, own in groupby(rows(batches), itemgetter(0)):
                sha = hashlib.sha256()
                for _, turn, role, text, _ in own:
                    sha.update(f"{chr(10) if turn else ''}{role}:{text}".encode("utf-8", "replace"))
                yield conv_id, sha.hexdigest()

        return batched(each(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")
