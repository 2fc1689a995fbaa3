"""Likely repairs of misspelt values, found by an index of what is left when one character is deleted.

Two texts are one replaced character apart exactly if deleting the character at the same place leaves the
same text, and one inserted character apart exactly if a deletion in one gives the other. Values therefore
meet under such rests, and each takes the most frequent value of its groups. No pair is ever written out.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir, ship_package


#: Texts are numbers in base ``BASE`` modulo this prime, so that a rest's number follows from its two ends.
PRIME, BASE = 2**127 - 1, 0x2545F4914F6CDD1D9E3779B97F4A7C15


def text_numbers(text: str) -> list[bytes]:
    """128 bits for the text and for what is left after deleting its first, second, ... character.

    Equal texts have equal numbers, and others in practice never. The work grows with the length alone.
    """
    codes = [ord(c) + 1 for c in text]
    ends, powers = [0], [1]
    for code in reversed(codes):
        ends.append((code * powers[-1] + ends[-1]) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    numbers, start = [ends[-1]], 0
    for left, code in zip(range(len(codes) - 1, -1, -1), codes):
        numbers.append((start * powers[left] + ends[left]) % PRIME)
        start = (start * BASE + code) % PRIME
    return [n.to_bytes(16) for n in numbers]


def close_repairs(values: DataFrame) -> DataFrame:
    """For each value with a more frequent close one, the most frequent of those: repair, repair_rows, distance.

    ``values`` holds distinct (column, value, rows). Values of a column are close if, trimmed and in lower
    case, they are equal (distance 0) or one inserted, deleted or replaced character apart (distance 1), and
    if they hold the same digits in the same order. Of equally frequent repairs the smallest text counts.
    """
    shared_dir(values.sparkSession)
    ship_package(values.sparkSession)
    # Places in the order of preference stand for the values, so that no text is copied to each of its rests.
    ranked = (values.withColumn("plain", F.lower(F.trim("value"))).orderBy(F.desc("rows"), "value", "column")
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    digits = F.regexp_replace("plain", r"\P{Nd}", "")
    numbers = F.pandas_udf(lambda texts: pd.Series([text_numbers(t) for t in texts]), "array<binary>")
    # 128 bits for the column, the digits, the deleted character's place and what is left.
    entry = lambda deleted, number, whole: F.struct(*[F.xxhash64(F.lit(seed), "column", "digits", deleted, number).alias(name)
                                                      for seed, name in enumerate(["rest", "check"])], F.lit(whole).alias("whole"))
    whole_text = F.lit(0)
    entries = F.flatten(F.transform("numbers", lambda number, deleted: F.when(
        deleted == 0, F.array(entry(whole_text, number, True))).otherwise(
        F.array(entry(deleted, number, True), entry(whole_text, number, False)))))
    group = Window.partitionBy("rest", "check")
    whole = F.min(F.when(F.col("whole"), F.col("place"))).over(group)
    longer = F.min(F.when(~F.col("whole"), F.col("place"))).over(group)
    met = (ranked.select("place", "column", digits.alias("digits"), numbers("plain").alias("numbers"))
           .select("place", F.explode(entries).alias("e")).select("place", "e.*")
           .select("place", F.when(F.col("whole"), F.least(whole, longer)).otherwise(whole).alias("best")))
    best = met.where(F.col("best") < F.col("place")).groupBy("place").agg(F.min("best").alias("best"))
    repairs = ranked.select(F.col("place").alias("best"), F.col("value").alias("repair"), F.col("rows").alias("repair_rows"),
                            F.col("plain").alias("repair_plain"))
    return (ranked.join(best, "place").join(repairs, "best").where(F.col("repair_rows") > F.col("rows"))
            .select("column", "value", "rows", "repair", "repair_rows",
                    F.when(F.col("plain") == F.col("repair_plain"), 0).otherwise(1).alias("distance")))


def propose_repairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Close, more frequent values for the values of each text column of ``df``; nulls are left out."""
    counts = [df.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("rows")).where(F.col("value").isNotNull())
              .select(F.lit(c).alias("column"), "value", "rows") for c in columns]
    return close_repairs(reduce(DataFrame.union, counts))
