"""Conversation repair against a search through all edits, on turns made up for the tests."""

from __future__ import annotations

import random
import re

from tyrebook.llm.conversations import cheapest_edits, repair_conversations


def all_edits(initials, faults) -> tuple[int, str]:
    """The cheapest edits, ASCII-least first, of all that insert up to four messages."""
    found = [(4 * len(initials), "D" * len(initials))]
    stack = [(0, "", 0, "")]
    while stack:
        cost, audit, at, roles = stack.pop()
        if cost > found[0][0]:
            continue
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            found = [min(found[0], (cost, audit))]
        if audit.count("I") < 4:
            stack += [(cost + 3, audit + "I", at, roles + r) for r in "ua"]
        if at < len(initials):
            stack.append((cost + 4, audit + "D", at + 1, roles))
            if faults[at] not in ("blank", "duplicate"):
                cost += 3 * (faults[at] == "truncated")
                stack.append((cost, audit + "K", at + 1, roles + (initials[at] or "?")))
                stack += [(cost + 3, audit + "R", at + 1, roles + r) for r in "ua"]
    return found[0]


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(1)
    for _ in range(300):
        initials = tuple(rng.choice(["s", "u", "a", "u", "a", "", " "]) for _ in range(rng.randint(0, 4)))
        faults = tuple(rng.choice([None, None, None, "truncated", "blank", "duplicate"]) for _ in initials)
        assert cheapest_edits(initials, faults) == all_edits(initials, faults), (initials, faults)


def test_a_long_conversation_is_solved():
    rng = random.Random(2)
    initials = tuple(rng.choice("suua") for _ in range(3000))
    cost, audit = cheapest_edits(initials, (None,) * 3000)
    assert len(audit.replace("I", "")) == 3000
    assert cost == 3 * (audit.count("I") + audit.count("R")) + 4 * audit.count("D")


def test_conversations(spark):
    """Made-up chat turns."""
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "Well"),
        (3, None, "system", "Be brief."), (3, 7, None, None),
        (4, 2, "assistant", " \n"), (None, 0, "user", "Lost?"),
    ]
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {k: tuple(r[1:8]) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 1, 8, "DD"), 4: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert [tuple(m) for m in found[2].messages] == [("user", "Hi."), ("assistant", "Well")]
    assert [tuple(m) for m in found[None].messages] == [("user", "Lost?"), ("assistant", "")]
    assert repair_conversations(turns.limit(0)).count() == 0
