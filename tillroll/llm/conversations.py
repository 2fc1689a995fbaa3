"""Repair of chat conversations whose turns are damaged or out of order, by generalised LR parsing.

The roles of a sound conversation follow a small grammar: it is empty, or an optional system turn and
then pairs of a user and an assistant turn. A damaged one is parsed with weighted edits: turns may be
deleted, given another role, or put in with an empty text. All parses advance together, turn by turn.
Their stacks are cells that parses share, and of parses with equal stack tops the cheapest goes on, so a
few parses are left however long the conversation is.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ship_package

#: Initials of the roles that may follow each stack top: nothing yet, a system or user turn, whole pairs.
FOLLOWS = {"": "su", "s": "u", "u": "a", "pairs": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: What the edits cost. Keeping a turn is free, and a truncated turn that stays adds ``TRUNCATED``.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Turns of a conversation wait in memory up to this many bytes, and beyond it in the task's temporary folder.
WAITING_BYTES = 1 << 24

BLANKS = r"\x20\x09-\x0D"
TURN = "conv_id long, turn long, role string, text string, fault string"
REPAIRED = ("conv_id long, place long, edit string, cost long, turn long, fault string, role_before string, "
            "role string, text string")


class Parse(NamedTuple):
    """What the edits cost so far, their initials in order, and the stack, as (top, cells below)."""

    cost: int
    edits: str
    stack: tuple | None


def top(stack: tuple | None) -> str:
    return stack[0] if stack else ""


def push(stack: tuple | None, role: str) -> tuple | None:
    """The stack after a turn of ``role`` and all reductions; None where the grammar forbids the turn."""
    if not role or role not in FOLLOWS[top(stack)]:
        return None
    if role != "a":
        return role, stack
    before = stack[1]  # below the user turn: nothing, a system turn or pairs, all of which join the new pair
    return "pairs", before[1] if before else None


def cheapest(parses: Iterable[Parse]) -> dict[str, Parse]:
    """Of the parses with equal stack tops, that with the least cost, then the least edits.

    What may follow depends on the top alone. No edits are the beginning of others of the same cost, so
    whichever come first now also come first with anything added.
    """
    best: dict[str, Parse] = {}
    for parse in parses:
        name = top(parse.stack)
        if name not in best or parse[:2] < best[name][:2]:
            best[name] = parse
    return best


def with_inserts(parses: dict[str, Parse]) -> dict[str, Parse]:
    """The parses and what they become by putting in turns, as long as that makes any top cheaper."""
    while True:
        more = [Parse(p.cost + INSERT, p.edits + "I", stack)
                for p in parses.values() for role in ROLES if (stack := push(p.stack, role))]
        found = cheapest([*parses.values(), *more])
        if found == parses:
            return parses
        parses = found


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> tuple[int, str]:
    """The least cost that repairs a conversation and the initials of its edits: Delete, Insert, Keep, Rerole.

    ``turns`` are the role's initial and the fault of each turn. Blank and duplicate turns are deleted.
    Of equally cheap repairs, the one whose initials come first in ASCII counts.
    """
    settled, parses = [], {"": Parse(0, "", None)}
    for role, fault in turns:
        after = []
        for cost, edits, stack in with_inserts(parses).values():
            after.append(Parse(cost + DELETE, edits + "D", stack))
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + (TRUNCATED if fault == "truncated" else 0)
            after += [Parse(kept + price, edits + edit, pushed)
                      for edit, price, new in (("K", 0, role), *(("R", REROLE, r) for r in ROLES))
                      if (pushed := push(stack, new))]
        common = commonprefix([p.edits for p in cheapest(after).values()])
        settled.append(common)  # all parses agree on these edits, so they need no more copying
        parses = {k: p._replace(edits=p.edits[len(common):]) for k, p in cheapest(after).items()}
    complete = [p for name, p in with_inserts(parses).items() if name in ("", "pairs")]
    best = min(complete, key=lambda p: p[:2])
    return best.cost, "".join(settled) + best.edits


def edit_turns(edits: str, turns: Iterable[tuple]) -> Iterator[tuple]:
    """The turns (turn, role, text, fault) after ``edits``, as (edit, cost, turn, fault, old role, role, text)."""
    turns, stack = iter(turns), None
    for edit in edits:
        due = FOLLOWS[top(stack)][-1]
        turn, before, text, fault = (None, None, "", None) if edit == "I" else next(turns)
        role = ROLES[due] if edit in "IR" else before
        cost = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
        if edit != "D":
            stack = push(stack, role[0])
            cost += TRUNCATED if fault == "truncated" else 0
        yield edit, cost, turn, fault, before, role, text


def table_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_batches(rows: Iterable[tuple], schema: pa.Schema, characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a bounded size."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


LONG, STRING = pa.int64(), pa.string()
REPAIRED_ARROW = pa.schema([("conv_id", LONG), ("place", LONG), ("edit", STRING), ("cost", LONG), ("turn", LONG),
                            ("fault", STRING), ("role_before", STRING), ("role", STRING), ("text", STRING)])
REPORT_ARROW = pa.schema([("conv_id", LONG), ("gaps", LONG), ("blank", LONG), ("duplicate", LONG), ("truncated", LONG),
                          ("illegal", LONG), ("cost", LONG), ("audit", STRING), ("repaired_sha256", STRING)])


def repaired_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Edited turns of whole conversations, which come in order. A conversation's texts wait for its edits."""
    for conv_id, turns in groupby(table_rows(batches), key=lambda row: row[0]):
        with SpooledTemporaryFile(max_size=WAITING_BYTES) as waiting:
            def stored():
                for _, *turn in turns:
                    pickle.dump(turn, waiting)
                    yield turn[1][:1], turn[3]

            _, edits = cheapest_edits(stored())
            waiting.seek(0)
            back = (pickle.load(waiting) for _ in range(len(edits) - edits.count("I")))
            for place, row in enumerate(edit_turns(edits, back), start=1):
                yield conv_id, place, *row


def first_fault(seen: str) -> Column:
    """blank, duplicate, truncated or null, whichever holds first for a turn's text."""
    return (F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank").when(F.col(seen), "duplicate")
            .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair, the deleted ones included.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. A null role or text counts as
    a blank, and turns of a null conv_id form a conversation. Turns go in order of ``turn`` (nulls first),
    then role and text. A turn is a duplicate if its role and text came earlier.

    Returns conv_id, place (from 1), edit (D, I, K or R), cost, turn, fault, role_before, role and text.
    Rows other than D are the repaired conversation. The rows of a conversation lie in one partition,
    together and in order of place. An empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen"))
    return (rows.select("conv_id", "turn", "role", "text", first_fault("seen").alias("fault"))
            .mapInArrow(lambda batches: to_batches(repaired_turns(batches), REPAIRED_ARROW), REPAIRED))


def conversation_report(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in groupby(table_rows(batches), key=lambda row: row[0]):
        cost, audit, faults, illegal, last = 0, [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, None
        first_turn = last_turn = None
        turns, digest, joint = 0, hashlib.sha256(), ""
        for _, _, edit, price, turn, fault, before, role, text in rows:
            cost += price
            audit.append(edit)
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
                joint = "\n"
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += last is not None and last + before[:1] not in ("su", "ua", "au")
            last = before[:1]
            if turn is not None and turn != last_turn:
                first_turn = turn if first_turn is None else first_turn
                last_turn, turns = turn, turns + 1
        gaps = last_turn - first_turn + 1 - turns if turns else 0
        yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order of rows it needs.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: turns by their
    first fault; illegal: neighbours whose roles may not follow each other before the repair; cost and
    audit: the edits' total cost and initials; repaired_sha256: of the repaired ``role:text`` lines.
    """
    return repaired.mapInArrow(
        lambda batches: to_batches(conversation_report(batches), REPORT_ARROW),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")
