"""Conversation repair against a search through all edits. The chat turns are made up for the test."""

import hashlib
import random
import re
from itertools import groupby, product

from tillroll.llm.conversations import cheapest_edits, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, fault long, place string"


def every_repair(turns, inserts=3):
    """(cost, edits, roles) of each way to edit ``turns`` into a sound order of roles with few inserts."""
    choices = []
    for role, fault in turns:
        kept = 3 if fault == "truncated" else 0
        stay = [] if fault in ("blank", "duplicate") else [(kept, "K", role), (kept + 3, "R", "u"), (kept + 3, "R", "a")]
        choices.append([(4, "D", ""), *stay])
    put_in = [tuple(c) for n in range(inserts + 1) for c in product([(3, "I", "u"), (3, "I", "a")], repeat=n)]
    for gaps in product(put_in, repeat=len(turns) + 1):
        if sum(map(len, gaps)) > inserts:
            continue
        for edits in product(*choices):
            steps = [s for gap, edit in zip(gaps, [*edits, None]) for s in (*gap, *([edit] if edit else []))]
            if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
                yield sum(s[0] for s in steps), "".join(s[1] for s in steps)


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    for _ in range(60):
        turns = [(rng.choice("suauax "), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(5))]
        assert cheapest_edits(turns) == min(every_repair(turns)), turns


def test_long_conversations():
    assert cheapest_edits([("u", None), ("a", None)] * 20_000 + [("u", None)]) == (3, "K" * 40_001 + "I")
    assert cheapest_edits([(" ", None)] * 3_000) == (9_000, "R" * 3_000)


def by_definition(rows):
    """The report of one conversation's rows, which are in order: faults by plain Python, edits as given."""
    seen, faults, ends = set(), [], re.compile(r"[^\x20\x09-\x0D]")
    for _, role, text in rows:
        solid = ends.findall(text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, audit = cheapest_edits([(role[:1], f) for (_, role, _), f in zip(rows, faults)])
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    lines, turns = [], iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(turns)
        if edit != "D":
            after = [r[:1] for r, _ in lines]
            lines.append((role if edit == "K" else "assistant" if after[-1:] == ["u"] else "user", text))
    joined = "\n".join(f"{role}:{text}" for role, text in lines)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(joined.encode()).hexdigest())


def test_reports_of_odd_conversations(spark):
    rng = random.Random(9)
    texts = ["", " \t", "Good day.", "Good day.", "What is the", "Tea!\n ", "Ünd so weiter?", "x" * 5_000, None]
    rows = [(conv, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
             rng.choice(texts), 7, "clash") for conv in [None, *range(40)] for _ in range(rng.randrange(1, 9))]
    got = {r[0]: tuple(r)[1:] for r in report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    filled = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows]
    filled.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2], r[3]))
    want = {conv: by_definition([r[1:] for r in turns]) for conv, turns in groupby(filled, key=lambda r: r[0])}
    assert got == want


def test_repaired_turns(spark):
    rows = [(1, 1, "assistant", "Hello.", 0, ""), (1, 2, "user", "", 0, ""), (1, 3, "user", "Any tea?", 0, "")]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.place, r.edit, r.cost, r.role_before, r.role, r.text) for r in got] == [
        (1, "I", 3, None, "user", ""), (2, "K", 0, "assistant", "assistant", "Hello."), (3, "D", 4, "user", "user", ""),
        (4, "K", 0, "user", "user", "Any tea?"), (5, "I", 3, None, "assistant", "")]
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and report_repairs(empty).count() == 0
