"""Conversation repair against a search through all edits, and on odd rows."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from quarry.llm.conversation_repair import audits, conversation_report, repaired_digests, repaired_turns

LEGAL, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def every_repair(word, roles="", cost=0, edits="", inserted=0):
    """Cost and edits of all repairs with at most three insertions."""
    if not BEGUN.fullmatch(roles):
        return
    if inserted < 3:
        for role in "ua":
            yield from every_repair(word, roles + role, cost + 5, edits + "I", inserted + 1)
    if not word:
        if LEGAL.fullmatch(roles):
            yield cost, edits
        return
    letter, rest = word[0], word[1:]
    yield from every_repair(rest, roles, cost + 2, edits + "D", inserted)
    if letter != "x":
        extra = 5 * letter.isupper()
        yield from every_repair(rest, roles + letter.lower(), cost + extra, edits + "K", inserted)
        for role in "ua":
            yield from every_repair(rest, roles + role, cost + 1 + extra, edits + "R", inserted)


def test_cheapest_edits_of_all_short_conversations():
    words = ["".join(w) for n in range(4) for w in product("suaoSUAOx", repeat=n)] + ["uauaa", "suUax", "aauus", "sAuoau", "auauau"]
    found = list(audits(sorted(w[::-1] for w in words)))
    assert len(found) == len(words)
    for ending, cost, edits in found:
        assert (cost, edits) == min(every_repair(ending[::-1])), ending[::-1]


#: Made-up turns: (conv_id, turn, role, text).
TURNS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "What now?"), (2, 1, "user", "What now?"), (2, 4, "assistant", "Nothing."),
    (3, 0, "assistant", "Yes."), (3, None, "user", "No?"), (3, 2, "user", "cut sho"), (3, 3, "assistant", " \n"),
    (4, 0, None, None), (4, 1, "tool", "42."), (4, 2, "user", ". ! \x0b"),
    (None, 0, "user", "Lost."),
]
REPORT = {
    1: (0, 0, 0, 0, 0, 0, "KK"),
    2: (2, 0, 1, 0, 1, 2, "KKDK"),
    3: (1, 1, 0, 1, 0, 4, "KKDD"),
    4: (0, 1, 0, 0, 2, 4, "DRR"),
    None: (0, 0, 0, 0, 0, 2, "D"),
}


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id int, turn int, role string, text string, audit string, headed int").repartition(4)
    report = conversation_report(turns)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == REPORT
    repaired = repaired_turns(turns, report)
    got = {}
    for r in repaired.collect():
        got.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert got == {
        1: ["user:Hello there.", "assistant:Hi!"],
        2: ["system:Be brief.", "user:What now?", "assistant:Nothing."],
        3: ["user:No?", "assistant:Yes."],
        4: ["user:42.", "assistant:. ! \x0b"],
    }
    want = {i: hashlib.sha256("\n".join(own).encode()).hexdigest() for i, own in got.items()}
    assert {r.conv_id: r.repaired_sha256 for r in repaired_digests(repaired).collect()} == want


def test_long_conversations(spark):
    # Made up: one conversation of many turns that lacks its last answer, one very long text.
    rows = [(1, i, "assistant" if i % 2 else "user", f"{i}.") for i in range(9_999)] + [(2, 0, "user", "long " * 400_000 + ".")]
    rows += [(2, 1, "assistant", "Short.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = conversation_report(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in report.collect()} == {1: (2, "K" * 9_998 + "D"), 2: (0, "KK")}
    assert repaired_turns(turns, report).count() == 10_000


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report = conversation_report(none)
    assert report.count() == 0 and repaired_digests(repaired_turns(none, report)).count() == 0
