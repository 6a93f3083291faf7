"""Repair damaged conversations with the cheapest edits that restore a proper order of roles.

A proper conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns can be kept, given another role, deleted or
inserted. What the rest of a conversation costs depends only on the state it is
entered in, so a short vector of costs stands for all that follows. Reduced by
their smallest entry, few such vectors exist. Tables built once tell what every
block of four turns makes of each of them: a conversation is read backward by
one lookup per block, and then forward, each block expanded in turn, to name
the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riverlens.llm.documents import BLANKS

#: What was said last: nothing, a system turn, a user turn or an assistant turn; and the state after the turn due next.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The end of a conversation costs the missing turns of its last pair.
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Turns are coded by the initial of their role, four more for cut-off ones, and one code for those that must go.
INITIALS, CUT_OFF, MUST_GO, CODES = "sua", 4, 8, 9
BLOCK = 4
#: Initials that may follow each other.
LEGAL = {(0, 1), (1, 2), (2, 1)}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def after(state: int, initial: int) -> int | None:
    """The state after keeping a turn whose role has this initial; None where it may not stand."""
    if initial == 0:
        return SYSTEM if state == START else None
    return initial + 1 if initial < 3 and DUE[state] == initial + 1 else None


def options(state: int, code: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of all that can be done with a turn, by letter."""
    yield "D", DELETE, state
    if code != MUST_GO:
        extra = UNFINISHED if code >= CUT_OFF else 0
        kept = after(state, code % CUT_OFF)
        if kept is not None:
            yield "K", extra, kept
        yield "R", extra + REROLE, DUE[state]


class Tables(NamedTuple):
    """Cost vectors by number, and what a turn or a block before them makes of each.

    ``turn[v, code]`` and ``block[v, codes]`` give the number of the new vector,
    ``turn_cost`` and ``block_cost`` what was taken off it; ``moves[v][code]``
    gives edits and next state for each state before the turn.
    """

    vectors: list[tuple[int, ...]]
    turn: np.ndarray
    turn_cost: np.ndarray
    block: np.ndarray
    block_cost: np.ndarray
    moves: list[list[list[tuple[str, int]]]]


@cache
def tables() -> Tables:
    vectors, turn, turn_cost, moves = [AT_END], [], [], []
    for rest in vectors:  # grows until no turn leads to a new vector
        ids, taken, steps = [], [], []
        for code in range(CODES):
            own = [min(cost + rest[to] for _, cost, to in options(p, code)) for p in range(4)]
            full = [min(own[p], INSERT + own[DUE[p]], 2 * INSERT + own[DUE[DUE[p]]]) for p in range(4)]
            steps.append([_cheapest(p, code, rest, full) for p in range(4)])
            taken.append(min(full))
            vector = tuple(c - taken[-1] for c in full)
            if vector not in vectors:
                vectors.append(vector)
            ids.append(vectors.index(vector))
        turn.append(ids)
        turn_cost.append(taken)
        moves.append(steps)
    turn, turn_cost = np.array(turn), np.array(turn_cost)
    block, cost = turn, turn_cost
    for _ in range(BLOCK - 1):  # one more turn in front: its code is the lowest digit
        cost = (cost[:, :, None] + turn_cost[block]).reshape(len(vectors), -1)
        block = turn[block].reshape(len(vectors), -1)
    return Tables(vectors, turn, turn_cost, block, cost, moves)


def _cheapest(state: int, code: int, rest: tuple[int, ...], full: list[int]) -> tuple[str, int]:
    """The first by letter of the cheapest edits up to and including this turn, and the state after it."""
    letters = ""
    while True:
        best = {letter: to for letter, cost, to in options(state, code) if cost + rest[to] == full[state]}
        if "D" not in best and INSERT + full[DUE[state]] == full[state]:
            letters, state = letters + "I", DUE[state]
            continue
        letter = min(best)
        return letters + letter, best[letter]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation: Delete, Insert, Keep, Rerole; the first by letter of equals."""
    t = tables()
    tail = len(codes) - len(codes) % BLOCK
    digits = np.frombuffer(codes, np.uint8)[:tail].reshape(-1, BLOCK).astype(np.int64) @ CODES ** np.arange(BLOCK)
    at, cost = 0, 0
    for code in reversed(codes[tail:]):
        cost += int(t.turn_cost[at, code])
        at = int(t.turn[at, code])
    ends = np.zeros(len(digits), np.int16)  # the vector behind each block
    for i in range(len(digits) - 1, -1, -1):
        ends[i] = at
        cost += int(t.block_cost[at, digits[i]])
        at = int(t.block[at, digits[i]])
    cost += t.vectors[at][START]

    state, letters = START, []
    for i, end in enumerate(chain(ends.tolist(), [0])):
        block, behind = codes[i * BLOCK : (i + 1) * BLOCK], [end]
        for code in block[:0:-1]:
            behind.append(int(t.turn[behind[-1], code]))
        for code in block:
            edits, state = t.moves[behind.pop()][code][state]
            letters.append(edits)
    return cost, "".join(letters) + "I" * (AT_END[state] // INSERT)


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns, nulls in role and text read as one space, with a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _diagnosis(conversation: int | None, turns: Iterator[tuple]) -> tuple:
    """Faults and edits of a conversation, given its turns in order; a row without code announces a new text."""
    codes, new, last = bytearray(), False, None
    blank = duplicate = truncated = illegal = numbers = 0
    lowest = highest = None
    for _, turn, code, initial in turns:
        if code is None:
            new = True
            continue
        if turn is not None and turn != highest:
            lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
        if code == MUST_GO:
            blank += 1
        elif not new:
            duplicate += 1
            code = MUST_GO
        elif code >= CUT_OFF:
            truncated += 1
        illegal += last is not None and (last, initial) not in LEGAL
        codes.append(code)
        new, last = False, initial
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return conversation, gaps, blank, duplicate, truncated, illegal, *cheapest_edits(bytes(codes))


def diagnose(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    Turns are taken in the order of ``turn``, nulls first, and equal numbers by
    role and a digest of the text. A turn has at most one fault: blank (nothing
    but white space, null texts too), duplicate (role and text occurred before)
    or truncated (no ``.``, ``!`` or ``?`` at its end). ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours whose roles may not follow each
    other. ``audit`` holds the initials of the cheapest edits.

    The first turn with a text is found by an aggregate, so no task collects
    the texts of a conversation; one task holds one byte per turn of it, as
    many as its ``audit`` has.
    """
    turns = _turns(conversations)
    ending = F.rtrim("text", F.lit(BLANKS))
    initial = F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1).when(F.startswith("role", F.lit("a")), 2).otherwise(3)
    cut_off = F.when(F.right(ending, F.lit(1)).isin(".", "!", "?"), 0).otherwise(CUT_OFF)
    code = F.when(ending == "", MUST_GO).otherwise(initial + cut_off)
    own = turns.select("conv_id", "turn", "role", "digest", code.alias("code"), initial.alias("initial"))
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("at"))
    none = F.lit(None).cast("int")
    both = own.union(first.select("conv_id", "at.turn", "role", "digest", none, none))
    placed = both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "code")
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_diagnosis(c, turns) for c, turns in groupby(_rows(batches), itemgetter(0))), schema)

    return placed.select("conv_id", "turn", "code", "initial").mapInArrow(read, from_arrow_schema(schema))


def _edited(turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired turns of a conversation, whose first row holds the edits."""
    state = START
    for letter in next(turns)[1]:
        _, _, role, text = next(turns) if letter != "I" else (None, None, "", "")
        if letter == "D":
            continue
        state = INITIALS.index(role[0]) + 1 if letter == "K" else DUE[state]
        yield role if letter == "K" else ROLES[state], text


def _with_edits(conversations: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Conversations together and in order, each after a row with its audit: conv_id, audit, role, text."""
    none = F.lit(None)
    edits = diagnosis.select("conv_id", "audit", none.alias("turn"), none.alias("role"), none.alias("digest"), none.alias("text"))
    rows = edits.unionByName(_turns(conversations), allowMissingColumns=True).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").select("conv_id", "audit", "role", "text")


def repaired(conversations: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (from 0, without gaps), role, text. Nothing is left of hopeless conversations."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0))
        return _batches(((c, i, *turn) for c, rows in groups for i, turn in enumerate(_edited(rows))), schema)

    return _with_edits(conversations, diagnosis).mapInArrow(edit, from_arrow_schema(schema))


def repaired_digests(conversations: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns as ``role:text`` on lines of their own: conv_id, repaired_sha256."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(turns: Iterator[tuple]) -> str:
        whole, gap = sha256(), ""
        for role, text in _edited(turns):
            whole.update(f"{gap}{role}:{text}".encode())
            gap = "\n"
        return whole.hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((c, digest(rows)) for c, rows in groupby(_rows(batches), itemgetter(0))), schema)

    return _with_edits(conversations, diagnosis).mapInArrow(read, from_arrow_schema(schema))
