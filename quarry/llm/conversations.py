"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty or has an optional system turn and then user and
assistant turns in alternation, the last one by the assistant. Turns can be
kept, deleted or given another role, and empty turns can be put in. Which
edits are cheapest is found by dynamic programming over four states: nothing
yet, after the system, after a user and after an assistant turn.

Rows are put in order once and cut into blocks of about the square root of the
longest conversation. Each block is reduced to the cost of getting from one
state to another. Running backwards over these gives the cost of finishing from
each state at the end of each block, which is all that is stored. The blocks are
then worked out again, now forwards, to choose the edits. So neither a task nor
a row holds a long conversation as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from quarry.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]"
INITIALS = "sua"
FAULTS = ["blank", "duplicate", "truncated"]
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
FAR = 1 << 40
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn of each role leads to, by the state before it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
# What can be done before and with one row, in ASCII order. No more than two turns in a row need to be put in.
ACTIONS = sorted(i + edit for i, edit in product(["", "I", "II"], "DKR"))
STEPS = "conv_id long, place long, step int, edit string, role string, text string, old_role string, fault string"


def put_in(state: int, times: int) -> tuple[int, list[str]]:
    """The state after putting in turns, and their roles."""
    roles = []
    for _ in range(times):
        roles.append(ROLES[state])
        state = AFTER[roles[-1][0]][state]
    return state, roles


def action_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state by ``[kind of row, state, action]``.

    A row's kind is its role's place in ``INITIALS`` (or 3), plus 4 if it is truncated and 8 if it must go.
    Kind 16 stands for no row.
    """
    cost = np.full((17, 4, len(ACTIONS)), FAR)
    then = np.zeros_like(cost)
    for kind, state, (i, action) in product(range(16), range(4), enumerate(ACTIONS)):
        after, _ = put_in(state, len(action) - 1)
        price = INSERT * (len(action) - 1)
        if action[-1] == "D":
            cost[kind, state, i], then[kind, state, i] = price + DELETE, after
            continue
        role = ROLES[after][0] if action[-1] == "R" else (INITIALS + "-")[kind % 4]
        if kind < 8 and after in AFTER.get(role, {}):
            price += (REROLE if action[-1] == "R" else 0) + (TRUNCATED if kind & 4 else 0)
            cost[kind, state, i], then[kind, state, i] = price, AFTER[role][after]
    cost[16, :, 0], then[16, :, 0] = 0, range(4)
    return cost, then


COST, THEN = action_tables()
# Turns that must still be put in at the end, by state.
TAILS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
FINISH = np.array([INSERT * TAILS[s] for s in range(4)])


def kinds(codes: pd.Series) -> np.ndarray:
    """Strings of letters (``A`` for kind 0) as a matrix, filled up with kind 16 in front."""
    width = max(map(len, codes))
    text = "".join(c.rjust(width, chr(65 + 16)) for c in codes)
    return np.frombuffer(text.encode(), np.uint8).reshape(-1, width) - 65


def back(kind: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row back: the cost of finishing from each state, and the first of the cheapest actions in ASCII order.

    ``end`` has the costs after the row, by ``[block, state]``.
    """
    costs = COST[kind] + np.take_along_axis(end[:, None, :], THEN[kind], axis=2)
    return costs.min(axis=2), costs.argmin(axis=2)


@F.pandas_udf(ArrayType(LongType()))
def block_costs(codes: pd.Series) -> pd.Series:
    """The cost of getting from each state to each other one through a block, state by state."""
    rows = kinds(codes)
    ends = []
    for state in range(4):
        end = np.full((len(rows), 4), FAR)
        end[:, state] = 0
        for j in reversed(range(rows.shape[1])):
            end = np.minimum(back(rows[:, j], end)[0], FAR)
        ends.append(end)
    return pd.Series(list(np.stack(ends, axis=2).reshape(len(rows), 16)))


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def checkpoints(costs: pd.Series) -> pd.Series:
    """For all blocks of a conversation in order, the cost of finishing from each state after the block."""
    found = []
    for blocks in costs:
        ends = [FINISH]
        for block in blocks[:0:-1]:
            ends.append((np.asarray(block).reshape(4, 4) + ends[-1]).min(axis=1))
        found.append(ends[::-1])
    return pd.Series(found)


@F.pandas_udf(ArrayType(StringType()))
def block_edits(codes: pd.Series, end: pd.Series) -> pd.Series:
    """A block's cheapest edits for each state before it: a letter for each row's state and action, then the last state."""
    rows, end = kinds(codes), np.stack(end.to_numpy())
    choices = np.zeros((len(rows), rows.shape[1], 4), np.int64)
    for j in reversed(range(rows.shape[1])):
        end, choices[:, j] = back(rows[:, j], end)
    every, found = np.arange(len(rows)), []
    for entry in range(4):
        state = np.full(len(rows), entry)
        letters = np.zeros((len(rows), rows.shape[1] + 1), np.uint8)
        for j in range(rows.shape[1]):
            action = choices[every, j, state]
            letters[:, j] = 48 + len(ACTIONS) * state + action
            state = THEN[rows[:, j], state, action]
        letters[:, -1] = 48 + state
        found.append(letters)
    sizes = codes.str.len()
    return pd.Series([[x[i, -n - 1:].tobytes().decode() for x in found] for i, n in enumerate(sizes)])


@F.pandas_udf(ArrayType(LongType()))
def entries(last: pd.Series) -> pd.Series:
    """The state before each block of a conversation and after all of them; ``last`` has the state after each block by the one before."""
    found = []
    for blocks in last:
        states = [START]
        for after in blocks:
            states.append(int(after[states[-1]]))
        found.append(states)
    return pd.Series(found)


def in_order(turns: DataFrame) -> DataFrame:
    """``(conv_id, role, text, place)``: ``place`` rises by one from turn to turn of a conversation, apart from a few leaps.

    Ties are put in order by role and by how the text begins. Equal rows are spread, however many there are.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    keys = ["conv_id", "turn", F.left("role", F.lit(64)), F.left("text", F.lit(64)), F.xxhash64("role", "text"), "copy"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.monotonically_increasing_id().alias("copy"))
    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("place")))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns(conv_id, turn, role, text)`` sound.

    Turns are taken by number, null first; null roles and texts count as one
    space. A row's fault is ``blank`` (no word), ``duplicate`` (same role and
    text as an earlier turn) or ``truncated`` (doesn't end in ``.``, ``!`` or
    ``?``). Blank and duplicate rows must go; other truncated rows can stay at
    a price. Roles are told apart by their first letter.

    Returns one row per edit: ``edit`` is K (kept), D (deleted), I (put in) or R
    (given another role), in the order of ``place`` and ``step``. ``role`` and
    ``text`` are those after the repair; ``old_role`` and ``fault`` are those of
    the row, and null for turns put in. Of equally cheap repairs, the one whose
    edits come first in ASCII order is taken. Rows without ``conv_id`` form one
    conversation.
    """
    rows = stored(in_order(turns), "turns")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    end = F.regexp_extract("text", rf"(?s)({WORD})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    initial = F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1)
    kind = initial + F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    marked = stored(rows.join(first, "place", "left").withColumn("fault", fault)
                    .select("conv_id", "place", "fault", F.char(65 + kind).alias("kind")), "faults")
    longest = marked.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    bits = (int(longest ** 0.5) - 1).bit_length() if longest > 1 else 0
    blocks = stored(marked.groupBy("conv_id", F.shiftright("place", bits)).agg(
        F.min("place").alias("at"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "kind"))), lambda x: x["kind"]), "").alias("kinds")), "blocks")

    def by_conversation(df, value, work):
        """Apply ``work`` to the values of each conversation's blocks in order, and give each block its result and the next one."""
        listed = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", value.alias("v")))).alias("b"))
        done = listed.select(F.col("b.at").alias("at"), work(F.col("b.v")).alias("r"))
        return done.select(F.posexplode("at").alias("i", "at"), "r").select(
            "at", F.get("r", F.col("i")).alias("result"), F.when(F.size("r") == F.col("i") + 2, F.get("r", F.col("i") + 1)).alias("last"))

    ends = by_conversation(blocks.select("conv_id", "at", block_costs("kinds").alias("costs")), F.col("costs"), checkpoints)
    edits = stored(blocks.join(ends, "at").select("conv_id", "at", block_edits("kinds", "result").alias("edits")), "edits")
    after = F.transform("edits", lambda e: F.right(e, F.lit(1)).cast("int"))
    states = by_conversation(edits.select("conv_id", "at", after.alias("after")), F.col("after"), entries)
    chosen = edits.join(states, "at").select("at", "last", F.get("edits", F.col("result")).alias("e"))
    letters = chosen.select("at", "last", F.posexplode(F.split(F.expr("left(e, length(e) - 1)"), "")).alias("i", "letter"), F.length("e").alias("n"))
    code = F.ascii("letter") - 48
    per_row = letters.select((F.col("at") + F.col("i")).alias("place"), (code / len(ACTIONS)).cast("int").alias("state"),
                             (code % len(ACTIONS)).alias("action"), F.when(F.col("i") == F.col("n") - 2, F.col("last")).alias("last"))
    return _spelled_out(rows.join(marked.select("place", "fault"), "place").join(per_row, "place"))


def _spelled_out(rows: DataFrame) -> DataFrame:
    """One row per edit, from each row's state, action and, at the end of a conversation, last state."""
    def steps(state, action):
        after, roles = put_in(state, len(action) - 1)
        return [("I", r) for r in roles] + [(action[-1], ROLES[after] if action[-1] == "R" else None)]

    table = lambda lists: F.array(*(F.array(*(F.struct(F.lit(e).alias("edit"), F.lit(r).cast("string").alias("role")) for e, r in x)) for x in lists))
    done = table([steps(s, a) for s in range(4) for a in ACTIONS])
    tail = table([[("I", r) for r in put_in(s, TAILS[s])[1]] or [("", None)] for s in range(4)])
    both = F.concat(F.get(done, F.col("state") * len(ACTIONS) + F.col("action")),
                    F.when(F.col("last").isin(SYSTEM, USER), F.get(tail, F.col("last"))).otherwise(F.array().cast("array<struct<edit:string,role:string>>")))
    own = F.col("s.edit") != "I"
    return rows.select("*", F.posexplode(both).alias("step", "s")).select(
        "conv_id", "place", "step", "s.edit", F.coalesce("s.role", "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"),
        F.when(own, F.col("role")).alias("old_role"), F.when(own, F.col("fault")).alias("fault"))


REPORT = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports from edits in order; of a conversation, only its edits' letters are held."""
    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in REPORT.split(", "))])
    now, last, written, done = None, None, "", []

    def close():
        done.append(now | {"audit": "".join(now["audit"]), "repaired_sha256": now["repaired_sha256"].hexdigest()})

    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now["conv_id"]:
                if now:
                    close()
                now = {"conv_id": row["conv_id"], "illegal": 0, "cost": 0, "audit": [], "repaired_sha256": hashlib.sha256()} | dict.fromkeys(FAULTS, 0)
                last, written = None, ""
            edit, fault = row["edit"], row["fault"]
            if edit != "I":
                now["illegal"] += last is not None and last + row["old_role"][:1] not in ("su", "ua", "au")
                last = row["old_role"][:1]
                if fault:
                    now[fault] += 1
            now["cost"] += {"K": 0, "D": DELETE, "I": INSERT, "R": REROLE}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            now["audit"].append(edit)
            if edit != "D":
                now["repaired_sha256"].update(f"{written}{row['role']}:{row['text']}".encode())
                written = "\n"
        yield pa.RecordBatch.from_pylist(done, schema=schema)
        done = []
    if now:
        close()
        yield pa.RecordBatch.from_pylist(done, schema=schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, and the edits of ``repair`` with their cost.

    ``gaps`` counts the numbers missing between the first and the last turn.
    ``illegal`` counts neighbouring turns whose roles can't follow each other.
    ``audit`` has the edits' letters; ``repaired_sha256`` digests the repaired
    conversation as lines of ``role:text``. A digest is made in order, so the
    edits of one conversation stream through one task.
    """
    edits = repair(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    numbers = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long")).distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    found = edits.mapInArrow(_sum_up, REPORT)
    return (found.alias("f").join(numbers.alias("n"), F.col("f.conv_id").eqNullSafe(F.col("n.conv_id")))
            .select("f.conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"))
