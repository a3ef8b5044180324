"""Repair of conversations whose messages are made up for the test."""

import random
import re
from itertools import product

from quire.llm.conversations import apply_edits, cheapest_edits, faults, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, turns string"
FAULTS = ["", "", "", "truncated", "blank"]


def every_repair(roles, found):
    """The least cost and first audit among all ways to edit, with at most one message inserted between two."""
    choices = []
    for role, fault in zip(roles, found):
        options = [("D", 2, "")]
        if fault != "blank":
            extra = 5 if fault else 0
            options += [("K", extra, role or "?"), ("R", extra + 1, "u"), ("R", extra + 1, "a")]
        choices += [[("", 0, ""), ("I", 5, "u"), ("I", 5, "a")], options]
    choices.append([("", 0, ""), ("I", 5, "u"), ("I", 5, "a")])
    ways = ((sum(e[1] for e in w), "".join(e[0] for e in w)) for w in product(*choices) if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in w)))
    return min(ways)


def test_edits_equal_the_best_of_all_repairs():
    rng = random.Random(3)
    for n in [0, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3, 3] + [4] * 25:
        roles = [rng.choice("suuaat") for _ in range(n)]
        found = [rng.choice(FAULTS) for _ in range(n)]
        assert cheapest_edits(roles, found) == every_repair(roles, found), (roles, found)


def test_very_long_conversations_are_repaired():
    rng = random.Random(4)
    messages = [(rng.choice(["system", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "", "cut off", f"No {i}!"])) for i in range(30_000)]
    cost, audit = cheapest_edits([r[:1] for r, _ in messages], faults(messages))
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in apply_edits(messages, audit))) and cost > 0


def test_odd_conversations_have_defined_results(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And now?"), (1, 4, "user", "And now?"), (1, 5, "assistant", "cut"),
            (2, None, None, None), (3, None, "user", "Hi."), (3, None, None, "No role."), (None, 7, "assistant", "Alone."), (4, 2, "user", None)]
    found = repair_conversations(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)).collect()
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for r in found}
    assert got == {
        1: (2, 0, 1, 1, 1, 6, "KKDDD"),
        2: (0, 0, 0, 0, 0, 0, ""),
        3: (0, 0, 0, 0, 1, 2, "RR"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    texts = {r["conv_id"]: [(m["role"], m["text"]) for m in r["repaired"]] for r in found}
    assert texts[1] == [("user", "Hi."), ("assistant", "Hello!")]
    # Without a role, the message sorts before the user's; both get the role that is due.
    assert texts[3] == [("user", "No role."), ("assistant", "Hi.")]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
