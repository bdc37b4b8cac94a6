"""Conversation repair against a search through all edits. The conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from quarry.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, fault int"
INITIALS = {"K": 0, "D": 4, "I": 3, "R": 3}


def cheapest(rows):
    """``(cost, audit, repaired)`` by taking the least (cost, audit) from a heap until a sound end is found."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        if not re.fullmatch("s?(ua)*u?", roles) or (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        step = lambda price, edit, j, role, text: heapq.heappush(
            heap, (cost + price, audit + edit, j, roles + role[:1] if role is not None else roles, out + ((f"{role}:{text}",) if role is not None else ())))
        for role in ("user", "assistant"):
            step(3, "I", i, role, "")
        if i < len(rows):
            role, text, fault = rows[i]
            step(4, "D", i + 1, None, "")
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    step(extra, "K", i + 1, role, text)
                for new in ("user", "assistant"):
                    step(3 + extra, "R", i + 1, new, text)


def plain(rows):
    found = []
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        seen, marked = set(), []
        for _, _, role, text, *_ in own:
            role, text = (" " if x is None else x for x in (role, text))
            words = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, out = cheapest(marked)
        turns = {r[1] for r in own} - {None}
        faults = [sum(f == name for *_, f in marked) for name in conversations.FAULTS]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        found.append((conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, illegal, cost, audit,
                      hashlib.sha256("\n".join(out).encode()).hexdigest()))
    return found


def made_up(seed=5):
    rng = random.Random(seed)
    rows = []
    for conv in range(120):
        turn = 0
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 9, 14])):
            turn += rng.choice([1, 1, 1, 3])
            role = rng.choice(["system", "user", "user", "assistant", "assistant", None, "", "tool"])
            rows.append((conv, turn, role, rng.choice(["Yes.", "No!", f"t{turn}?", "cut", "cut off\n", "", None, " \n", "Ends. "]), 1, 2))
    rows += [(500, None, "user", "Only."), (None, 3, "user", "No id."), (None, 4, "assistant", "None.")]
    rows += [(501, 7, "user", "Same.")] * 40 + [(502, t, ["user", "assistant"][t % 2 ^ (t > 90)], f"{t}.") for t in range(200)]
    return [(*r, 1, 2)[:6] for r in rows]


def test_repair(spark):
    rows = made_up()
    report = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, report), key=key) == sorted(plain(rows), key=key)


def test_repaired_turns(spark):
    turns = [(1, 0, "user", "Hi.", 0, 0), (1, 1, "user", "Again", 0, 0), (1, 2, "user", "Hi.", 0, 0), (2, 0, "system", "Be kind.", 0, 0)]
    edits = conversations.repair(spark.createDataFrame(turns, SCHEMA)).orderBy("place", "step").collect()
    assert [(r.conv_id, r.edit, r.role, r.text, r.old_role, r.fault) for r in edits] == [
        (1, "K", "user", "Hi.", "user", None), (1, "R", "assistant", "Again", "user", "truncated"), (1, "D", "user", "Hi.", "user", "duplicate"),
        (2, "D", "system", "Be kind.", "system", None)]


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
