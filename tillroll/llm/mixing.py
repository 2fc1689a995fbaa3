"""Mixing sources to target weights by a low-discrepancy schedule of equal-token blocks.

Golden-ratio points run through the cumulative weights of the sources and say whose turn it is, so
every stretch of the mix holds the sources close to their weights. Each source answers its turns
with the next block of its shuffled documents, and starts over when they are used up.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import word_count
from tillroll.llm.running import running_total
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

#: Slots up to 2^48 keep their point exact to 9 digits by splitting the slot number at 2^24.
SPLIT = 1 << 24
with localcontext() as digits:
    digits.prec = 50
    GOLDEN = (Decimal(5).sqrt() - 1) / 2
    STEP, SPLIT_STEP = float(GOLDEN), float(GOLDEN * SPLIT % 1)
#: Cells of the unit interval by which points find their source.
CELLS = 1024
#: Each source's documents and turns are numbered in this many pieces.
SPAN_BITS = 10


class Mix(NamedTuple):
    """``documents``: doc_id, source, size, source_size, target, taken. ``pieces``: the mix itself,
    in order of ``position``: source, doc_id, first_word (from 0) and words taken from it."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weight: Column, repeats: int) -> DataFrame:
    """Add ``place``, ``weight`` and ``target`` to one row per source (source, source_size).

    Sources are placed 0, 1, ... by code point, null last; ``weight`` may use ``place``. Together
    the targets equal all sizes. A target stops at ``repeats`` times its source's size, and what
    is over goes to the other sources by weight. This is a table of sources, not of documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    placed = (sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.col("source_size") * float(repeats)))
    # In order of limit per weight, sources stop as long as the rest's level would pass their limit.
    order = [F.col("limit") / F.col("weight"), F.col("place")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = placed.withColumns({
        "left": F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
        "weights": F.sum("weight").over(onward)})
    stopped = levels.withColumn("level", F.when(F.col("left") / F.col("weights") * F.col("weight") < F.col("limit"),
                                                F.col("left") / F.col("weights")))
    first_open = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first("level", ignorenulls=True).over(first_open)
    return (stopped.withColumn("target", F.when(F.col("level").isNull(), F.col("limit"))
                               .otherwise(F.least(level * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "place", "weight", "target"))


def point(slot: str) -> Column:
    """The golden-ratio point of a slot number, from 0 up to 1."""
    x = F.floor(F.col(slot) / SPLIT) * F.lit(SPLIT_STEP) + F.col(slot) % SPLIT * F.lit(STEP)
    return x - F.floor(x)


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slots`` turns dealt to the sources: position, place, turn (from 0 in each source).

    ``sources`` gives each ``place`` its number of ``turns``; together they are ``slots``. A source
    that the points give a turn too many loses its last; one short of turns gets them at the end.
    """
    ends = F.sum("turns").over(Window.orderBy("place"))
    ranges = sources.filter("turns > 0").select("place", "turns", (ends - F.col("turns")).alias("low"), ends.alias("high"))
    cell = lambda bound: F.least(F.floor(F.col(bound) * (CELLS / slots)), F.lit(CELLS - 1)).cast("int")
    cells = ranges.withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    points = (sources.sparkSession.range(slots).withColumnRenamed("id", "position").withColumn("point", point("position"))
              .withColumn("cell", F.floor(F.col("point") * CELLS).cast("int")))
    at = F.col("point") * slots
    dealt = (points.join(cells, "cell").filter((at >= F.col("low")) & (at < F.col("high")))
             .select("position", "place", "turns", F.floor(F.col("position") * ((1 << SPAN_BITS) / slots)).alias("span"),
                     F.lit(1).cast("long").alias("one")))
    turns = running_total(dealt, "place", "span", ["position"], "one", "turn").filter("turn < turns")
    got = dealt.groupBy("place").agg(F.count("*").alias("got"))
    short = (ranges.join(got, "place", "left").withColumn("got", F.coalesce("got", F.lit(0)))
             .filter("got < turns").select("place", F.explode(F.expr("sequence(got, turns - 1)")).alias("turn")))
    return turns.select("position", "place", "turn").unionByName(
        short.select((F.col("turn") + slots).alias("position"), "place", "turn"))


def mix_sources(docs: DataFrame, weight: Column, repeats: int = 3, block_words: int = 256,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> Mix:
    """Mix all documents so that each source gives words in proportion to its ``weight``.

    The mix has as many words as the documents. No document is used more than ``repeats`` times.
    Each source's words come to its target exactly (rounded to a word): its last block is cut.
    Texts without words, null texts among them, take no part and have ``taken`` 0. Null is a source
    of its own. Repeated rows count as separate documents. Other columns of ``docs`` play no part.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"),
        F.xxhash64(F.lit("mix"), id_column, text_column).alias("shuffled")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weight, repeats).withColumns({
        "quota": F.round("target").cast("long"),
        "blocks": F.ceil(F.col("source_size") / block_words),
    }).withColumn("turns", F.when(F.col("source_size") > 0, F.expr(
        f"quota div source_size * blocks + ceil(quota % source_size / {block_words}D)")).otherwise(0)).checkpoint()
    slots = sources.agg(F.sum("turns")).first()[0] or 0

    named = rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select(
        "r.*", "place", "source_size", "target", F.shiftright("shuffled", 64 - SPAN_BITS).alias("span"))
    placed = running_total(named, "place", "span", ["shuffled", "doc_id", "size"], "size", "start")
    parts = (placed.filter("size > 0")
             .withColumn("block", F.explode(F.expr(
                 f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
             .select("place", "block", "doc_id", "source", "start",
                     F.greatest("start", F.col("block") * block_words).alias("from"),
                     F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words).alias("to")))
    turns = (schedule(sources, max(slots, 1)).join(sources.select("place", "quota", "source_size", "blocks"), "place")
             .select("position", "place", F.expr("turn % blocks").alias("block"),
                     F.expr("quota - turn div blocks * source_size").alias("end")))
    pieces = (turns.join(parts, ["place", "block"]).filter(F.col("from") < F.col("end"))
              .withColumn("words", F.least("to", "end") - F.col("from")))
    taken = pieces.groupBy("place", "start").agg(F.sum("words").alias("taken"))
    own = placed.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
    documents = own.join(taken, ["place", "start"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return Mix(documents, pieces.select("position", "source", "doc_id",
                                        (F.col("from") - F.col("start")).alias("first_word"), "words"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, its sources weighing 1, 2, 3, 1, ...

    Returns doc_id, size, source_size, target and taken, both of the latter in words.
    """
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, F.col("place") % 3 + 1).documents.select("doc_id", "size", "source_size", "target", "taken")
