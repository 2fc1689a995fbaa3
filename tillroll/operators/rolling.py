"""Profiles of any range of days from stored daily summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sizes of the quantile and distinct-value sketches: ranks are off by about 0.4 % and distinct counts by
#: 0.8 % (one standard deviation), well inside the 1 % and 5 % that the profiles promise.
QUANTILE_SIZE, DISTINCT_BITS = 1200, 14


def daily_summaries(rows: DataFrame, day: Column, columns: list[str]) -> DataFrame:
    """One row per day and column: count, mean, squared deviations, extremes and two sketches.

    Rows without a day are left out. A day's rows are summed up where they are read, so a busy day is no
    larger than any other.
    """
    def summary(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.struct(F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                        (F.var_pop(x) * F.count(x)).alias("deviations"), F.min(x).alias("min"), F.max(x).alias("max"),
                        F.expr(f"kll_sketch_agg_double(cast(`{c}` AS double), {QUANTILE_SIZE})").alias("quantiles"),
                        F.hll_sketch_agg(x.cast("string"), DISTINCT_BITS).alias("distinct"))

    days = rows.withColumn("date", day).where(F.col("date").isNotNull()).groupBy("date").agg(
        F.array(*map(summary, columns)).alias("columns"))
    return days.select("date", F.inline("columns"))


def profile_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each range (date, first, last) and column, the profile of the days from first to last.

    count, mean, stddev, min and max are exact; q25, q50, q75 and distinct_values come from the sketches.
    """
    columns = [c for c in summaries.columns if c != "date"]
    day = summaries.select(F.col("date").alias("day"), *columns)
    inside = ranges.select("date", F.explode(F.sequence("first", "last")).alias("day")).join(day, "day")
    moments = F.collect_list(F.when(F.col("count") > 0, F.struct("count", "mean", "deviations")))
    merged = inside.groupBy("date", "column").agg(
        F.sum("count").alias("count"), (F.sum(F.col("count") * F.col("mean")) / F.nullif(F.sum("count"), F.lit(0))).alias("mean"),
        moments.alias("days"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.expr(f"kll_merge_agg_double(quantiles, {QUANTILE_SIZE})").alias("quantiles"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"))
    deviations = F.aggregate("days", F.lit(0.0), lambda total, d: total + d["deviations"]
                             + d["count"] * (d["mean"] - F.col("mean")) * (d["mean"] - F.col("mean")))
    quantile = lambda p: F.when(F.col("count") > 0, F.expr(f"kll_sketch_get_quantile_double(quantiles, {p}D)"))
    return merged.select(
        "date", "column", "count", "mean", F.when(F.col("count") > 1, F.sqrt(deviations / (F.col("count") - 1))).alias("stddev"),
        "min", *[quantile(p / 100).alias(f"q{p}") for p in (25, 50, 75)], "max", "distinct_values")
