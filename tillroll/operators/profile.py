"""Table profiling in as few scans as possible: shape, schema, statistics, nulls, rules.

Every statistic over many columns is computed in one aggregation and then turned into one row
per column with ``inline``; no profile collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillroll.operators.quantiles import DEFAULT_ACCURACY


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (every repeat counted) and ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), name, Spark type name and nullability."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def _unpivot(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed ``describe``: count, mean, sample stddev, numeric and text extremes per column.

    Numeric columns get mean, stddev (null below two values), ``min_num`` and ``max_num``; string
    columns get ``min_text`` and ``max_text`` in code-point order and are never averaged.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, structs = [], []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count(col).alias(f"n{i}"))
        if isinstance(types[c], NumericType):
            aggs += [F.avg(col).alias(f"m{i}"), F.stddev_samp(col).alias(f"s{i}"),
                     F.min(col).cast("double").alias(f"lo{i}"), F.max(col).cast("double").alias(f"hi{i}")]
            structs.append(F.struct(
                F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").cast("double").alias("mean"),
                F.col(f"s{i}").cast("double").alias("stddev"), F.col(f"lo{i}").alias("min_num"),
                F.col(f"hi{i}").alias("max_num"), F.lit(None).cast("string").alias("min_text"),
                F.lit(None).cast("string").alias("max_text")))
        else:
            text = col.cast("string") if not isinstance(types[c], StringType) else col
            aggs += [F.min(text).alias(f"lo{i}"), F.max(text).alias(f"hi{i}")]
            structs.append(F.struct(
                F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("double").alias("stddev"), F.lit(None).cast("double").alias("min_num"),
                F.lit(None).cast("double").alias("max_num"), F.col(f"lo{i}").alias("min_text"),
                F.col(f"hi{i}").alias("max_text")))
    return _unpivot(df.agg(*aggs), structs)


def summary_columns(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``describe`` plus approximate quartiles (observed values) for numeric columns, typed."""
    aggs, structs = [], []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [F.count(col).alias(f"n{i}"), F.avg(col).alias(f"m{i}"), F.stddev_samp(col).alias(f"s{i}"),
                 F.min(col).cast("double").alias(f"lo{i}"), F.max(col).cast("double").alias(f"hi{i}"),
                 F.percentile_approx(col.cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
        structs.append(F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").cast("double").alias("mean"),
            F.col(f"s{i}").cast("double").alias("stddev"), F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
            F.col(f"hi{i}").alias("max")))
    return _unpivot(df.agg(*aggs), structs)


def null_counts(df: DataFrame) -> DataFrame:
    """One row, one bigint per column under the same name: how many rows are null there."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def count_rules(df: DataFrame, rules: dict[str, Column], total: str | None = "rows") -> DataFrame:
    """One row counting, in a single scan, the rows for which each rule column is true."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()]
    return df.agg(*aggs)


def quality_report(df: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and rule failures, from one aggregation.

    ``failures`` maps a column to a boolean "breaks the rule" expression over non-null values;
    columns without a rule report null failures.
    """
    aggs, structs = [F.count(F.lit(1)).alias("rows")], []
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"z{i}"), F.count_distinct(col).alias(f"d{i}")]
        if c in failures:
            aggs.append(F.count_if(col.isNotNull() & F.coalesce(failures[c], F.lit(False))).alias(f"f{i}"))
            fail = F.col(f"f{i}")
        else:
            fail = F.lit(None).cast("bigint")
        structs.append(F.struct(
            F.lit(c).alias("column"), F.col("rows").alias("rows"), F.col(f"z{i}").alias("nulls"),
            F.col(f"d{i}").alias("distinct_values"), fail.alias("rule_failures")))
    return _unpivot(df.agg(*aggs), structs)


def count_by(df: DataFrame, *keys: str, name: str = "cnt_row") -> DataFrame:
    """Rows per group (null its own group); partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_profile(df: DataFrame, column: str, derived: dict[str, Column], name: str = "rows") -> DataFrame:
    """One row per distinct value of ``column`` (null included) with its row count and derived columns.

    Derived columns depend only on the value, so they are computed after the aggregation, once
    per distinct value instead of once per row.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    return counted.select(column, *[e.alias(k) for k, e in derived.items()], name)
