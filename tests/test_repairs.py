"""Repairs, reconciled tables and line numbers against their plain definitions. Misspelt values are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tillroll.functions.rules import invoice_block
from tillroll.operators.reconcile import differing_blocks, reconcile
from tillroll.operators.repairs import close_repairs


def distance(a, b):
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else 9
    return 1 if len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b))) else 9


def test_repairs_equal_all_comparisons(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aAbÉ 1", k=rng.randint(0, 6))) for _ in range(500)}
    words |= {"EIRE", "EIREs", "eire ", "SET OF 3", "SET OF 6", "SET OF 3 ", "Äpfel", "äpfel", "x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    values = {w: rng.randint(1, 9) for w in words}
    got = {(r.column, r.value): (r.rows, r.repair, r.repair_rows, r.distance) for r in close_repairs(spark.createDataFrame(
        [(c, w, n) for c in ("a", "b") for w, n in values.items()], "column string, value string, rows long")).collect()}
    want = {}
    plain = {w: (w.strip(" ").lower(), re.sub(r"\D", "", w)) for w in values}
    for w, n in values.items():
        close = [v for v in values if values[v] > n and plain[v][1] == plain[w][1] and distance(plain[v][0], plain[w][0]) < 2]
        if close:
            best = min(close, key=lambda v: (-values[v], v))
            want[w] = (n, best, values[best], distance(plain[best][0], plain[w][0]))
    assert got == {(c, w): v for c in ("a", "b") for w, v in want.items()}


def test_no_text_is_copied_to_its_rests(spark):
    values = spark.createDataFrame([("c", "EIRE", 9), ("c", "EIREs", 1)], "column string, value string, rows long")
    plan = close_repairs(values)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and not any(text in line for line in windows for text in ("digits", "column", "value", "own"))


def test_reconciliation_reads_only_blocks_that_differ(spark):
    source = spark.range(5000).select(F.col("id").cast("string").alias("InvoiceNo"), F.lit(1).alias("line_no"),
                                      (F.col("id") % 7).alias("q"), F.lit(None).cast("string").alias("text"))
    changed = F.when(F.col("InvoiceNo") == "4321", 99).otherwise(F.col("q"))
    loaded = source.where("InvoiceNo <> '77'").withColumn("q", changed).union(source.where("InvoiceNo = '3210'"))
    blocks = invoice_block(1000), invoice_block(10)
    keys = ["InvoiceNo", "line_no"]
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir"))
    assert {r.block for r in differing_blocks(source, loaded, *blocks, source.columns).collect()} == {7, 321, 432}
    got = {r.InvoiceNo: (r.right_rows, r.wrong_rows, r.wrong_columns) for r in reconcile(source, loaded, keys, *blocks).collect()}
    assert got == {"77": (0, 0, []), "3210": (2, 0, []), "4321": (0, 1, ["q"])}
    assert reconcile(source, source, keys, *blocks).isEmpty() and reconcile(source.limit(0), source.limit(0), keys, *blocks).isEmpty()
