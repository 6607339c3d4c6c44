"""Repair of conversations whose turns were lost, emptied, repeated, cut short or given the wrong role.

A sound conversation is empty or has one optional system turn, then user and
assistant turns in alternation that end with the assistant.  Every edit has a
cost, and the cheapest list of edits that makes a conversation sound is found by
iterative deepening: a depth-first search in the order of the edits' initials,
again and again under a cost bound that grows by one, which skips states known
to have failed.  The first path that it accepts is the answer.

=========  =======================================================  ====
edit       effect                                                   cost
=========  =======================================================  ====
``K``      keep the turn                                               0
``R``      give the turn the role that fits, user or assistant         1
``D``      delete the turn; blank and duplicate turns must go          2
``I``      insert a turn without text, by the user or assistant        5
=========  =======================================================  ====

A truncated turn that stays costs 5 more.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.arrow import batches_of, rows_of

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: What a conversation may be after the turns so far: nothing yet, or its last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow, apart from a system turn at the start.
FOLLOWS = ("user", "user", "assistant", "user")
AFTER = (USER, USER, ASSISTANT, USER)
#: The search settles this many turns at a time, the last ones first.
STRETCH = 64
BLANKS = " \t\n\v\f\r"


def _edits(turns: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(initial, cost, next turn, next state) of each edit at turn ``at``, by initial."""
    turn = turns[at : at + 1]
    if turn:
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, AFTER[state]
    if turn in ("", "-"):
        return
    extra = CUT_SHORT if turn.isupper() or turn == "?" else 0
    role = turn.lower()
    if role == "s" and state == START:
        yield "K", extra, at + 1, SYSTEM
    elif role == FOLLOWS[state][0]:
        yield "K", extra, at + 1, AFTER[state]
    yield "R", RELABEL + extra, at + 1, AFTER[state]


@functools.lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones, the first in ASCII order.

    ``turns`` has one character per turn: the initial of its role (``s``, ``u``,
    ``a``, or ``.`` for others), upper-case (``?`` for others) if the turn was cut
    short, and ``-`` if it must go.  The table of failed states holds, for each
    turn and state, the least cost that isn't ruled out yet.  It is first filled
    from the last stretch of turns back to the first, so that the time grows in
    proportion to the number of turns.
    """
    n = len(turns)
    least = [[0] * 4 for _ in range(n + 1)]
    least[n] = [0, 2 * INSERT, INSERT, 0]
    for start in range((n - 1) // STRETCH * STRETCH, -1, -STRETCH):
        end = min(start + STRETCH, n)
        floor = min(least[end])
        for at in range(end - 1, start - 1, -1):
            floor += 0 if turns[at] in "sua." else DELETE
            least[at] = [floor] * 4
        for state in range(4):
            while _search(turns, start, state, least[start][state], least, end) is None:
                pass
    return least[0][START], _search(turns, 0, START, least[0][START], least, n)


def _search(turns: str, start: int, state: int, bound: int, least: list[list[int]], end: int) -> str | None:
    """The first path of edits to turn ``end``, by their initials, that can stay within ``bound``; None if there is none.

    The costs from ``end`` on are settled.  A state that fails is entered into
    ``least``, so that the next search from the same place has a higher bound.
    """
    stack = [(start, state, bound, _edits(turns, start, state))]
    path: list[str] = []
    while stack:
        at, state, left, edits = stack[-1]
        if at == end and (end < len(turns) or state in (START, ASSISTANT)):
            return "".join(path)
        for initial, cost, then, after in edits:
            if cost + least[then][after] <= left:
                path.append(initial)
                stack.append((then, after, left - cost, _edits(turns, then, after)))
                break
        else:
            least[at][state] = max(least[at][state], left + 1)
            stack.pop()
            if path:
                path.pop()
    return None


def _text(column: str) -> Column:
    """The column as text, null as one space."""
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


def _streamed(turns: DataFrame, one: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, pa.DataType], ddl: str) -> DataFrame:
    """``one`` applied to the rows of each conversation in ``turns``, whose partitions are sorted by conv_id.

    The rows come in one by one, and what ``one`` yields goes out in small
    batches, so neither has to fit into memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema({"conv_id": first.schema.field(0).type} | columns)
        groups = itertools.groupby(rows_of(itertools.chain([first], batches)), lambda row: row[0])
        yield from batches_of(((key, *result) for key, members in groups for result in one(members)), schema)

    return turns.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {ddl}")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    Returns conv_id, the number of missing turn numbers (``gaps``), of ``blank``,
    ``duplicate`` (role and text were there before) and ``truncated`` turns (the last
    visible character isn't ``.``, ``!`` or ``?``), of neighbouring turns whose roles
    can't follow each other (``illegal``), and the repair's ``cost`` and ``audit``, one
    initial per edit.  A turn counts for its first fault only.

    Turns are taken by number, null first, then by role and text.  A null role or
    text counts as one space, a null conv_id is a conversation of its own, further
    columns are ignored, and an empty table gives no rows.  Texts aren't held: a
    task keeps about a hundred bytes for each turn of one conversation at a time.
    """
    last = F.right(F.rtrim(_text("text"), F.lit(BLANKS)), F.lit(1))
    marked = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        _text("role").alias("role"),
        _text("text").alias("text"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
        F.unhex(F.md5(F.concat(_text("role"), F.lit("\0"), _text("text")))).alias("content"),
    )
    placed = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("text")
    columns = dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string()}
    return _streamed(placed, _audit, columns, ", ".join(f"{name} long" for name in COUNTS) + ", audit string")


def _audit(members: Iterator[tuple]) -> Iterator[tuple]:
    """The counts and the audit of one conversation's (conv_id, turn, role, fault, content)."""
    numbers = [None, None, 0]
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen: set[bytes] = set()
    illegal, before, codes = 0, None, []
    for _, number, role, fault, content in members:
        if number is not None and number != numbers[1]:
            numbers = [number if numbers[0] is None else numbers[0], number, numbers[2] + 1]
        if fault != "blank" and content in seen:
            fault = "duplicate"
        seen.add(content)
        if fault:
            faults[fault] += 1
        initial = role[:1]
        if before is not None and before + initial not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        code = initial if initial in ("s", "u", "a") else "."
        codes.append({None: code, "truncated": code.upper() if code != "." else "?"}.get(fault, "-"))
    first, last, distinct = numbers
    gaps = 0 if first is None else last - first + 1 - distinct
    cost, audit = cheapest_edits("".join(codes))
    yield gaps, *faults.values(), illegal, cost, audit


def repaired_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain after the edits in ``audits(conv_id, audit)``: conv_id, place, role, text.

    ``audits`` comes from ``audit_conversations`` over the same turns.  Places count
    from 0.  The turns of a conversation come out in one partition, one after the
    other and in order.  They are streamed: a task holds one conversation's edits
    and a batch of its turns.  A conversation without remaining turns has no rows.
    """
    body = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), _text("role").alias("role"), _text("text").alias("text")
    ).withColumn("part", F.lit(1))
    # The edits come as a row of their own, in front of the conversation's turns.
    edits = audits.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("part"))
    placed = (
        edits.unionByName(body, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    columns = {"place": pa.int64(), "role": pa.string(), "text": pa.string()}
    return _streamed(placed, _apply, columns, "place long, role string, text string")


def _apply(members: Iterator[tuple]) -> Iterator[tuple[int, str, str]]:
    """(place, role, text) of each turn that stays; the first of (conv_id, role, text) holds the edits."""
    state, place = START, 0
    for edit in next(members)[2]:
        role, text = ("", "") if edit == "I" else next(members)[1:]
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s":
            state = SYSTEM
        else:
            role = role if edit == "K" else FOLLOWS[state]
            state = AFTER[state]
        yield place, role, text
        place += 1
