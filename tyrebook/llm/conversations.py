"""Repair of conversations whose turns are blank, repeated, out of turn or missing.

A sound conversation is empty, or has one system message at most and then user and assistant in turns,
the assistant last. The cheapest edits that lead there are found by depth-first branch and bound: an
explicit stack of unfinished edit lists, a lower bound on the cost of the messages still ahead, the best
finished list so far, and for each (message, role before it) the best list that came by, which ends all
worse ones. The search stops when nothing on the stack can beat the best list, which is then proved to
be the cheapest.

A conversation is one value of the result, so like any text it has to fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: The initials that may follow each initial; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FAULTS = ("blank", "duplicate", "truncated")
SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "messages array<struct<role: string, text: string>>"
)


def bounds(initials: tuple[str, ...], extra: list[int], doomed: list[bool]) -> list[dict[str, int]]:
    """No edits from a message on cost less than this, by the initial before it."""
    ahead = [{"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}]
    for initial, more, gone in zip(reversed(initials), reversed(extra), reversed(doomed), strict=True):
        after, here = ahead[-1], {}
        for last, follow in NEXT.items():
            here[last] = DELETE + after[last]
            if not gone:
                here[last] = min(here[last], REROLE + more + after[follow[-1]], more + after[initial] if initial and initial in follow else here[last])
        for last in "saus":
            here[last] = min(here[last], INSERT + here[NEXT[last][-1]])
        here[""] = min(here[""], INSERT + here["u"])
        ahead.append(here)
    return ahead[::-1]


@lru_cache(1 << 16)
def cheapest_edits(initials: tuple[str, ...], faults: tuple[str | None, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the ASCII-least of equally cheap ones.

    The letters are K (keep), R (give another role), D (delete) and I (insert a message).
    """
    extra = [TRUNCATED * (f == "truncated") for f in faults]
    doomed = [f in ("blank", "duplicate") for f in faults]
    ahead, count = bounds(initials, extra, doomed), len(initials)
    best = DELETE * count, "D" * count
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, "")]
    while stack:
        cost, audit, at, last = stack.pop()
        if (cost + ahead[at][last], audit) > (best[0], best[1][:len(audit)]) or reached.get((at, last), (cost + 1, "")) <= (cost, audit):
            continue
        reached[at, last] = cost, audit
        if at == count and last in ("", "a"):
            best = min(best, (cost, audit))
            continue
        follow = NEXT[last]
        steps = [(cost + INSERT, audit + "I", at, follow[-1])]
        if at < count:
            steps.append((cost + DELETE, audit + "D", at + 1, last))
        if at < count and not doomed[at]:
            steps.append((cost + REROLE + extra[at], audit + "R", at + 1, follow[-1]))
            if initials[at] and initials[at] in follow:
                steps.append((cost + extra[at], audit + "K", at + 1, initials[at]))
        stack += sorted(steps, key=lambda s: (s[0] + ahead[s[2]][s[3]], s[1]), reverse=True)
    return best


def find_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each message: blank, a duplicate of an earlier one, or truncated."""
    seen: set[tuple[str, str]] = set()
    found = []
    for message in messages:
        text = message[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if message in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(message)
    return found


def apply_edits(messages: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The messages after the edits that the letters name."""
    out: list[tuple[str, str]] = []
    rest, last = iter(messages), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            last = role[0] if edit == "K" else NEXT[last][-1]
            out.append((role if edit == "K" else ROLES[last], text))
    return out


def repair(turns: list[dict]) -> tuple:
    """Figures, edits and repaired messages of one conversation, given its turns in order."""
    messages = [(t["role"], t["text"]) for t in turns]
    initials, faults = tuple(role[:1] for role, _ in messages), tuple(find_faults(messages))
    known = {t["turn"] for t in turns} - {None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(initials, faults)
    fixed = [{"role": role, "text": text} for role, text in apply_edits(messages, audit)]
    return gaps, *(faults.count(f) for f in FAULTS), illegal, cost, audit, fixed


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repairs each conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Returns a row per conv_id: missing turn numbers (gaps), messages by fault (blank, duplicate,
    truncated), neighbours out of turn (illegal), cost, edit letters (audit) and the repaired messages.
    Giving a role costs 3, deleting 4, inserting 3 and leaving a truncated message 3; blank and
    repeated messages are always deleted. Turns without a number come first, and equal numbers are
    ordered by role and text. A null role or text counts as one space. Turns without a conv_id form
    one conversation. Other columns are ignored.
    """
    fill = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    whole = turns.select("conv_id", F.struct("turn", *fill).alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")[:9]]
        message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        kinds = [*[pa.int64()] * 7, pa.string(), message]
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                rows = [(c, *repair(t)) for c, t in zip(part["conv_id"].to_pylist(), part["turns"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return whole.mapInArrow(work, SCHEMA)
