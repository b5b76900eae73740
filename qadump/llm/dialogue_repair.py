"""Cheapest repair of broken conversations, by divide and conquer in linear space.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  Each turn is kept (K), given the role that is
due (R) or deleted (D).  What may follow depends on the last role alone, so
four states tell a place in a conversation apart, and a vector of four costs
says how cheaply each can be reached.  Forward costs from the start and
backward costs from the end meet in the middle; the cheapest crossing splits
the conversation in two, and each half is solved in the same way.

Adding a turn is never part of a cheapest repair: it would cost 5, while
deleting its partner and, at worst, a system turn left alone costs 4.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETYPE, DELETE, TRUNCATED = 1, 2, 5  # costs; a truncated turn that stays adds its own
BLANKS = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND, USELESS, CUT = range(3)  # faults: none, blank or duplicate, truncated
INITIALS = "sua "  # any other role counts as the last


def moves(initial: str, fault: int) -> list[list[tuple[int, str, int]]]:
    """Per state, what can be done with a turn: cost, letter and next state."""
    out = []
    for state in range(4):
        options = [(DELETE, "D", state)]
        if fault != USELESS:
            more = TRUNCATED if fault == CUT else 0
            if initial in NEXT[state]:
                options.append((more, "K", NEXT[state][initial]))
            due = next(s for s in NEXT[state].values() if s in ROLES)
            options.append((RETYPE + more, "R", due))
        out.append(options)
    return out


# A turn's kind is 3 * the place of its initial in INITIALS + its fault.
MOVES = [moves(initial, fault) for initial in INITIALS for fault in range(3)]


def forward(kinds: bytes, start: int) -> tuple[list[float], list[int]]:
    """Per state, the least cost to reach it over these turns, and the order of the letters that do so.

    Of equally cheap ways to a state, the one with the least letters counts.
    """
    costs, order = [inf] * 4, [0] * 4
    costs[start] = 0
    for kind in kinds:
        reached = [(inf, 0, "")] * 4
        for state, options in enumerate(MOVES[kind]):
            if costs[state] < inf:
                for cost, letter, after in options:
                    reached[after] = min(reached[after], (costs[state] + cost, order[state], letter))
        costs = [cost for cost, _, _ in reached]
        ranks = {way: i for i, way in enumerate(sorted(way[1:] for way in reached))}
        order = [ranks[way[1:]] for way in reached]
    return costs, order


def backward(kinds: bytes, end: int) -> list[float]:
    """Per state, the least cost to get from it to the end over these turns."""
    costs = [inf] * 4
    costs[end] = 0
    for kind in reversed(kinds):
        costs = [min(cost + costs[after] for cost, _, after in options) for options in MOVES[kind]]
    return costs


def letters(kinds: bytes, start: int, end: int) -> str:
    """The letters of the cheapest repair between two states; of several, the least in ASCII order."""
    if len(kinds) < 2:
        return min(((cost, letter) for kind in kinds for cost, letter, after in MOVES[kind][start] if after == end), default=(0, ""))[1]
    middle = len(kinds) // 2
    costs, order = forward(kinds[:middle], start)
    rest = backward(kinds[middle:], end)
    crossing = min(range(4), key=lambda state: (costs[state] + rest[state], order[state]))
    return letters(kinds[:middle], start, crossing) + letters(kinds[middle:], crossing, end)


def repair(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation."""
    costs, order = forward(kinds, START)
    end = min(ENDS, key=lambda state: (costs[state], order[state]))
    return int(costs[end]), letters(kinds, START, end)


# ---------------------------------------------------------------- tables


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in a task, sorted by turn (null first), role and text; copies stay."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "start", "said")


def _filled(turns: DataFrame) -> DataFrame:
    """The turns without null roles and texts, and what stands for a text in their order."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    return filled.withColumns({"start": F.substring("text", 1, 32), "said": digest})


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conv_id its faults and cheapest repair: AUDIT's columns.

    turns has conv_id, turn, role and text; conversations may name more
    conv_ids, which get zeros and an empty audit if they have no turn.  A turn
    is blank, else a duplicate of an earlier role and text, else truncated if
    it does not end in a full stop, question or exclamation mark.  Null roles
    and texts count as a space.  gaps are missing turn numbers, illegal are
    neighbours whose roles cannot follow each other.

    Texts stay outside Python.  A task holds about 30 bytes for each turn of
    one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    visible = F.rtrim("text", F.lit(BLANKS))
    cut = ~(visible.endswith(".") | visible.endswith("!") | visible.endswith("?"))
    marked = _filled(turns).select("conv_id", "turn", "role", "start", "said", (visible == "").alias("blank"), cut.alias("cut"))
    narrow = _in_order(marked).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "said", "blank", "cut")
    if conversations is not None:
        absent = conversations.select("conv_id").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            out.append((conv_id, *_audit(group)))
            if len(out) == 10_000:
                yield _batch(out, kind, AUDIT)
                out = []
        yield _batch(out, kind, AUDIT)

    found = narrow.mapInArrow(run, f"conv_id {kind}, {AUDIT}")
    if conversations is None:
        return found
    zeros = [F.lit("" if name == "audit" else 0).cast(t).alias(name) for name, t in (c.split() for c in AUDIT.split(", "))]
    return found.unionByName(absent.select("conv_id", *zeros))


def _batch(rows: list[tuple], kind: str, columns: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [("conv_id", kind), *(tuple(c.split()) for c in columns.split(", "))]
    values = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(v, types[t]) for v, (_, t) in zip(values, fields)], [name for name, _ in fields])


def _audit(turns: Iterator[tuple]) -> tuple:
    """AUDIT's values for one conversation's turns in order."""
    numbers, initials, said, blank, cut = [], [], bytearray(), bytearray(), bytearray()
    low = high = last = None
    distinct = 0
    for _, turn, initial, digest, is_blank, is_cut in turns:
        if turn is not None:
            low, high = turn if low is None else low, turn
            distinct, last = distinct + (turn != last), turn
        initials.append(initial)
        said += digest
        blank.append(is_blank)
        cut.append(is_cut)
    digests = np.frombuffer(bytes(said), dtype="V16")
    firsts = np.zeros(len(digests), bool)
    firsts[np.unique(digests.view("u8").reshape(-1, 2), axis=0, return_index=True)[1]] = True
    blanks = np.frombuffer(blank, bool)
    copies = ~firsts & ~blanks
    truncated = np.frombuffer(cut, bool) & firsts & ~blanks
    faults = np.where(blanks | copies, USELESS, np.where(truncated, CUT, SOUND))
    places = np.array([INITIALS.find(i) if i in ("s", "u", "a") else 3 for i in initials])
    cost, audit = repair((3 * places + faults).astype(np.uint8).tobytes())
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = 0 if low is None else high - low + 1 - distinct
    return gaps, int(blanks.sum()), int(copies.sum()), int(truncated.sum()), illegal, cost, audit


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn that is left: conv_id, position from 1, role and text.

    audits is what audit_conversations gave for turns.  Each task holds whole
    conversations in order, one turn at a time beside the batch.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    steps = audits.select("conv_id", F.lit(0).alias("step"), F.col("audit").alias("text"))
    both = steps.unionByName(_filled(turns).withColumn("step", F.lit(1)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            out = []
            for conv_id, step, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if step == 0:
                    audit, at, state, position = text, 0, START, 0
                    continue
                letter, at = audit[at], at + 1
                if letter == "D":
                    continue
                state = NEXT[state][role[0]] if letter == "K" else next(s for s in NEXT[state].values() if s in ROLES)
                position += 1
                out.append((conv_id, position, role if letter == "K" else ROLES[state], text))
            yield _batch(out, kind, "position long, role string, text string")

    return _in_order(both, "step").select("conv_id", "step", "role", "text").mapInArrow(run, f"conv_id {kind}, position long, role string, text string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """Per conv_id the SHA-256 of its turns, each as role:text, joined by line feeds.

    repaired must hold each conversation in one task and in order, as
    repair_turns returns it.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            out = []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 1:
                    if digest:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield _batch(out, kind, "repaired_sha256 string")
        if digest:
            yield _batch([(current, digest.hexdigest())], kind, "repaired_sha256 string")

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def describe_repairs(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """audits, with the digest of what each repair leaves; that of an empty text where nothing is left."""
    digests = digest_turns(repair_turns(turns, audits))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return audits.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
