"""Repair of damaged conversations with as few changes as possible.

A sound conversation is empty, or a system message that may be missing and then turns of user and assistant in pairs.  Blank
and repeated messages have to go.  Messages can be kept, given another role or deleted, and empty ones inserted, at a cost each.

The cheapest edits are found by iterative-deepening A*: a depth-first search that tries the edits of each message in alphabetical
order and turns back where the cost so far, plus a lower bound for the rest, exceeds a limit.  The limit rises to the
least cost that exceeded it until a path gets through, which is then the cheapest, and the first in
alphabetical order among equals.  States that failed are remembered with the cost that they need at least.  The lower
bound is the exact cost of a simpler grammar, without a system message.  At the start, keeping one may save its deletion.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import ship_package

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Where a conversation stands: at its start, after the system message, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next, and where it leads.
TURN = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
SOUND = (START, ASSISTANT)

_BLANK = " \t\n\v\f\r"
_ENDS = (".", "!", "?")
_FOUND = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def faults(messages: list[tuple[str, str]]) -> list[str]:
    """The first fault of each message: blank, duplicate, truncated, or ''."""
    seen: set[tuple[str, str]] = set()
    out = []
    for message in messages:
        text = message[1].strip(_BLANK)
        out.append("blank" if not text else "duplicate" if message in seen else "" if text.endswith(_ENDS) else "truncated")
        seen.add(message)
    return out


def least_costs(roles: list[str], found: list[str]) -> list[tuple[int, int]]:
    """For every place, the least cost of the rest when a user turn is due and when an assistant turn is due, if no system message is kept."""
    user, assistant = 0, INSERT
    out = [(user, assistant)]
    for role, fault in zip(reversed(roles), reversed(found)):
        if fault in ("blank", "duplicate"):
            user, assistant = user + DELETE, assistant + DELETE
        else:
            extra = TRUNCATED if fault else 0
            due_user = min(user + DELETE, extra + (0 if role == "u" else RETYPE) + assistant)
            due_assistant = min(assistant + DELETE, extra + (0 if role == "a" else RETYPE) + user)
            user, assistant = min(due_user, INSERT + due_assistant), min(due_assistant, INSERT + due_user)
        out.append((user, assistant))
    return out[::-1]


def cheapest_edits(roles: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and initials of the edits that make the first letters of roles sound: Delete, Insert, Keep or Rerole."""
    bounds = least_costs(roles, found)
    needed: dict[tuple[int, int], int] = {}

    def least(at: int, state: int) -> int:
        return needed.get((at, state), max(0, bounds[at][state == USER] - DELETE * (state == START)))

    def edits(at: int, state: int) -> list[tuple[str, int, int, int]]:
        """Every edit here as its initial, its cost, and the place and state that it leads to."""
        turn = TURN[state][1]
        if at == len(roles):
            return [("I", INSERT, at, turn)]
        out = [("D", DELETE, at + 1, state), ("I", INSERT, at, turn)]
        if found[at] not in ("blank", "duplicate"):
            extra = TRUNCATED if found[at] else 0
            if roles[at] == "s" and state == START:
                out.append(("K", extra, at + 1, SYSTEM))
            elif roles[at] == TURN[state][0][0]:
                out.append(("K", extra, at + 1, turn))
            out.append(("R", extra + RETYPE, at + 1, turn))
        return out

    limit = least(0, START)
    while True:
        # Each entry: place, state, cost so far, edits not yet tried.
        path = [(0, START, 0, iter(edits(0, START)))]
        taken: list[str] = []
        while path:
            at, state, cost, options = path[-1]
            if at == len(roles) and state in SOUND:
                return cost, "".join(taken)
            step = next((e for e in options if cost + e[1] + least(e[2], e[3]) <= limit), None)
            if step:
                initial, price, at, state = step
                taken.append(initial)
                path.append((at, state, cost + price, iter(edits(at, state))))
                continue
            needed[at, state] = max(least(at, state), min(price + least(a, s) for _, price, a, s in edits(at, state)))
            path.pop()
            if path:
                taken.pop()
        limit = least(0, START)


def apply_edits(messages: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The messages after the edits with these initials."""
    out: list[tuple[str, str]] = []
    at, state = 0, START
    for initial in audit:
        if initial == "D":
            at += 1
            continue
        role, text = ("", "") if initial == "I" else messages[at]
        at += initial != "I"
        if initial == "K" and role[:1] == "s":
            state = SYSTEM
        else:
            role = role if initial == "K" else TURN[state][0]
            state = TURN[state][1]
        out.append((role, text))
    return out


def repaired(turns: list[dict]) -> dict:
    """What is wrong with the rows of one conversation, the edits, and the messages after them."""
    turns = sorted((t for t in turns if t["role"] is not None or t["text"] is not None),
                   key=lambda t: (t["turn"] is not None, t["turn"] or 0, t["role"] or "", t["text"] or ""))
    messages = [(t["role"] or "", t["text"] or "") for t in turns]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    roles, found = [role[:1] for role, _ in messages], faults(messages)
    cost, audit = cheapest_edits(roles, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in apply_edits(messages, audit)],
    }


def repair_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired``, one per conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles can't follow each other.  The first
    fault of each message counts as ``blank``, ``duplicate`` (role and text stood earlier) or ``truncated`` (no full stop, exclamation or question
    mark at the end).  ``audit`` holds the initials of the cheapest edits and ``repaired`` the messages after them.

    Messages are ordered by turn, those without a number first, then by role and text.  A null role or text counts as an empty one.
    A row with neither is no message, so that a conversation of such rows only is empty.  A null conversation id is one conversation.
    A conversation is worked on as a whole and has to fit into one row, that is 2 GB.
    """
    ship_package(rows.sparkSession)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": key.as_py(), **repaired(turns.as_py())} for key, turns in zip(batch["conv_id"], batch["turns"])]
            yield pa.RecordBatch.from_pylist(rows, schema=schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        numbers = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        messages = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.schema([batch.schema.field("conv_id"), *numbers, ("audit", pa.string()), ("repaired", messages)])

    turns = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    whole = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.collect_list(turns).alias("turns"))
    return whole.mapInArrow(repair, f"conv_id {whole.schema['conv_id'].dataType.simpleString()}, {_FOUND}")
