"""Rendering of conversations for training, proven by reading them back.

Grammar of the rendered text, one turn after another:

    [ROLE]text[/ROLE]          for any role; letters, digits, _ and - name it
    [INST]text[/INST]          for the role ``user``
    text</s>                   for the role ``assistant``

A control string inside a text would end or open a turn.  Such strings take a
backslash behind their first character, and so do those that already have some,
so reading takes exactly one away.  A conversation is rendered as it is, read
back by the parser, and compared with its turns; only texts that come back
changed are escaped, until all turns are the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import batched, rows

ROLE = r"[A-Za-z0-9_=.%-]*"
CONTROL = re.compile(rf"(?P<open>[\[<])(?P<bars>\\*)(?P<rest>/?INST\]|/?ROLE:{ROLE}\]|/s>)")
"""Strings that mark turns, with any number of backslashes."""
MARK = re.compile(rf"\[INST\]|\[ROLE:(?P<role>{ROLE})\]")


def escaped(text: str) -> str:
    return CONTROL.sub(lambda m: f"{m['open']}\\{m['bars']}{m['rest']}", text)


def unescaped(text: str) -> str:
    return CONTROL.sub(lambda m: m["open"] + m["bars"][1:] + m["rest"], text)


def _role_name(role: str) -> str:
    """Any role as letters the grammar allows; others stand as %hex."""
    return "".join(c if re.fullmatch(r"[A-Za-z0-9_.-]", c) else f"%{ord(c):06x}" for c in role)


def _role_from(name: str) -> str:
    return re.sub(r"%([0-9a-f]{6})", lambda m: chr(int(m[1], 16)), name)


def render(turns: list[tuple[str, str]], escape: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the spans of it to learn from: the assistant's texts."""
    out, spans, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        text = escaped(text) if i in escape else text
        if role == "assistant":
            spans.append((at, at + len(text)))
            piece = f"{text}</s>"
        elif role == "user":
            piece = f"[INST]{text}[/INST]"
        else:
            piece = f"[ROLE:{_role_name(role)}]{text}[/ROLE:]"
        out.append(piece)
        at += len(piece)
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation; stops where the grammar does not hold."""
    turns, at = [], 0
    while at < len(formatted):
        mark = MARK.match(formatted, at)
        if mark:
            role, end = ("user", "[/INST]") if mark["role"] is None else (_role_from(mark["role"]), "[/ROLE:]")
            at = mark.end()
        else:
            role, end = "assistant", "</s>"
        stop = formatted.find(end, at)
        if stop < 0:
            break
        turns.append((role, unescaped(formatted[at:stop])))
        at = stop + len(end)
    return turns


def format_conversation(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render turns so that ``parse`` gives them back exactly.

    Turns that don't come back by themselves are escaped at once, so long
    conversations take few passes.
    """
    escape = {i for i, turn in enumerate(turns) if parse(render([turn], set())[0]) != [turn]}
    while True:
        formatted, spans = render(turns, escape)
        found = parse(formatted)
        if found == turns:
            return formatted, spans
        # The first turn that comes back changed holds what misled the parser, unless that is escaped already.
        wrong = next(i for i in range(len(turns)) if i >= len(found) or found[i] != turns[i])
        escape.add(next((i for i in range(wrong, len(turns)) if i not in escape), wrong))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start, end in code points).

    Takes conv_id, turn, role, text, a row per turn.  Turns follow their
    numbers, nulls first, equal numbers by role and text; repeated rows are turns
    of their own.  Null roles and texts count as empty, and rows without a
    conv_id form one conversation.  A conversation is one row of the result, so
    it has to fit in a task; nothing else does.
    """
    ordered = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for conv_id, own in rows(batches):
                formatted, spans = format_conversation([(t["role"], t["text"]) for t in own])
                yield conv_id, formatted, [{"start": a, "end": b} for a, b in spans]

        return batched(made(), pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(span))]), 2_000)

    return ordered.mapInArrow(each, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def digests(formatted: DataFrame) -> DataFrame:
    """What reading the rendered conversations gives back, as counts and digests.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn),
    loss_chars and loss_sha256 (the text under the loss spans, unescaped),
    formatted_chars.
    """
    import hashlib

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for conv_id, text, spans in rows(batches):
                turns = parse(text)
                learned = "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                sha = [hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in (whole, learned)]
                yield conv_id, len(turns), sha[0], len(learned), sha[1], len(text)

        schema = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        return batched(made(), pa.schema(schema))

    return formatted.mapInArrow(each, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
