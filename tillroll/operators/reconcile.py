"""Compare a loaded table with its source: digests of blocks first, rows only where those differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import row_hash


def block_digests(rows: DataFrame, block: Column, columns: list[str]) -> DataFrame:
    """(block, digest): a digest that depends on the rows of a block and how often each occurs, not on their order."""
    # Sums of 32-bit parts cannot overflow, and unlike exclusive-or they do not lose rows that occur twice.
    h = [row_hash(columns, seed) for seed in (1, 2)]
    sums = [F.sum(part) for x in h for part in (F.shiftrightunsigned(x, 32), x.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return rows.groupBy(block.alias("block")).agg(F.struct(F.count("*"), *sums).alias("digest"))


def differing_blocks(source: DataFrame, loaded: DataFrame, coarse: Column, fine: Column, columns: list[str]) -> DataFrame:
    """The fine blocks (block) that are not the same in both tables.

    Coarse digests are compared first; fine ones are made only inside the coarse blocks that differ.
    """
    def compare(a: DataFrame, b: DataFrame, block: Column) -> DataFrame:
        both = block_digests(a, block, columns).withColumnRenamed("digest", "a").join(
            block_digests(b, block, columns).select(F.col("block").alias("other"), F.col("digest").alias("b")),
            F.col("block").eqNullSafe(F.col("other")), "full")
        return both.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.coalesce("block", "other").alias("block"))

    wide = compare(source, loaded, coarse)
    return compare(in_blocks(source, wide, coarse), in_blocks(loaded, wide, coarse), fine)


def in_blocks(rows: DataFrame, blocks: DataFrame, block: Column) -> DataFrame:
    own = rows.withColumn("own_block", block)
    return own.join(blocks, own["own_block"].eqNullSafe(blocks["block"]), "left_semi").drop("own_block")


def reconcile(source: DataFrame, loaded: DataFrame, keys: list[str], coarse: Column, fine: Column) -> DataFrame:
    """Source rows that ``loaded`` lacks, repeats or holds with other values.

    ``source`` has one row per key. Returns the keys, right_rows and wrong_rows (loaded rows equal to the
    source row, and others) and wrong_columns, the columns in which any loaded row differs. Keys with
    exactly one right row and no other are left out. ``coarse`` and ``fine`` cut both tables into blocks by
    key; equal blocks are not compared row by row. Loaded rows are counted before they meet the source, so
    one that was loaded very often is no larger than any other.
    """
    values = [c for c in source.columns if c not in keys]
    loaded = loaded.select(*source.columns)
    blocks = differing_blocks(source, loaded, coarse, fine, source.columns).checkpoint()
    expected = in_blocks(source, blocks, fine).select(*keys, F.struct(*values).alias("right"))
    found = in_blocks(loaded, blocks, fine).groupBy(*source.columns).agg(F.count("*").alias("n")).select(
        *[F.col(k).alias(f"found_{k}") for k in keys], F.struct(*values).alias("own"), "n")
    same_key = [F.col(k).eqNullSafe(F.col(f"found_{k}")) for k in keys]
    both = expected.join(found, same_key, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    is_right = F.col("own").eqNullSafe(F.col("right"))
    differs = [F.bool_or((F.col("n") > 0) & ~F.col(f"own.{c}").eqNullSafe(F.col(f"right.{c}"))) for c in values]
    counted = both.groupBy(*keys).agg(
        F.sum(F.when(is_right, F.col("n")).otherwise(0)).alias("right_rows"),
        F.sum(F.when(is_right, 0).otherwise(F.col("n"))).alias("wrong_rows"),
        F.array_compact(F.array(*[F.when(d, c) for c, d in zip(values, differs)])).alias("wrong_columns"))
    return counted.where("right_rows <> 1 OR wrong_rows > 0")
