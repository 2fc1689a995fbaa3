"""The numbers behind the exploratory charts, computed over every row instead of a sample.

Each chart first reduces the column to a handful of scalars (count, extremes, quartiles,
standard deviation) and then runs one more distributed aggregation parameterised by them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import exact_quantiles

#: Grid size of the density curve.
DENSITY_POINTS = 200
#: Upper bound on histogram bins when the rule picks them.
MAX_BINS = 50


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def boxplot_stats(df: DataFrame, column) -> DataFrame:
    """Tukey box plot: linear quartiles, whiskers within 1.5 IQR of the box and the outlier count."""
    spark = df.sparkSession
    schema = ("n bigint, q1 double, median double, q3 double, "
              "whisker_low double, whisker_high double, outliers bigint")
    n, (q1, med, q3) = exact_quantiles(df, column, [0.25, 0.5, 0.75], "linear")
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, None)], schema)
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = _col(column).cast("double")
    inside = x.between(F.lit(lo_fence), F.lit(hi_fence))
    return df.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
        F.min(F.when(inside, x)).alias("whisker_low"),
        F.max(F.when(inside, x)).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )


def histogram_bins(n: int, lo: float, hi: float, q1: float, q3: float, max_bins: int = MAX_BINS) -> int:
    """Freedman-Diaconis bin count, capped; square-root rule when the IQR is 0; one bin for a constant."""
    rng = hi - lo
    if rng == 0:
        return 1
    iqr = q3 - q1
    if iqr == 0:
        return max(1, min(max_bins, int(math.floor(math.sqrt(n)))))
    return max(1, min(max_bins, int(math.ceil(rng / (2 * iqr * n ** (-1 / 3))))))


def histogram(df: DataFrame, column, bins: int | None = None) -> DataFrame:
    """Equal-width bins with counts and densities; empty bins included, the maximum in the last bin."""
    spark = df.sparkSession
    x = _col(column).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    n, (q1, q3) = exact_quantiles(vals, "x", [0.25, 0.75], "linear")
    schema = "bin int, lo double, hi double, count bigint, density double"
    if n == 0:
        return spark.createDataFrame([], schema)
    ext = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = ext["lo"], ext["hi"]
    k = bins or histogram_bins(n, lo, hi, q1, q3)
    width = (hi - lo) / k
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(k - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    density = (F.col("count") / F.lit(n * width)) if width > 0 else F.lit(None).cast("double")
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("hi"),
                    F.coalesce("count", F.lit(0)).alias("count"))
            .withColumn("density", density.cast("double")))


#: Terms of the kernel's series in a box, and the distance in bandwidths from which a box counts as nothing.
KERNEL_TERMS, KERNEL_REACH = 20, 9


def density_curve(df: DataFrame, column, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth by Scott's rule (s n^(-1/5)), by a fast Gauss transform.

    Values are summed up by boxes one bandwidth wide, as sums of powers of their distance from the middle.
    The kernel's Hermite series turns these into a box's share in each grid point near it. Rows are thus read
    once, and what follows depends on the number of boxes, not of values. The density is off by less
    than 1e-14 of its greatest possible value, phi(0) / h.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double"
    x = _col(column).cast("double")
    vals = df.select(x.alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = st
    if n < 2 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    start, step = lo - 3 * h, (hi - lo + 6 * h) / (points - 1)
    middle = F.lit(lo) + (F.col("box") + 0.5) * F.lit(h)
    t = (F.col("v") - middle) / F.lit(h)
    boxes = vals.withColumn("box", F.floor((F.col("v") - F.lit(lo)) / F.lit(h))).withColumn("t", t).groupBy("box").agg(
        F.array(*[F.sum(F.pow("t", F.lit(j))) / math.factorial(j) for j in range(KERNEL_TERMS)]).alias("powers"))
    first = F.greatest(F.ceil((middle - F.lit(KERNEL_REACH * h + start)) / F.lit(step)), F.lit(0))
    last = F.least(F.floor((middle + F.lit(KERNEL_REACH * h - start)) / F.lit(step)), F.lit(points - 1))
    near = boxes.where(first <= last).select("powers", middle.alias("middle"), F.explode(F.sequence(first, last)).alias("point"))
    u = (F.lit(start) + F.col("point") * F.lit(step) - F.col("middle")) / F.lit(h)
    # Hermite polynomials follow from the two before: H(j + 1) = u H(j) - j H(j - 1).
    zero, one = F.lit(0.0), F.lit(1.0)
    series = F.aggregate(
        "powers", F.struct(zero.alias("before"), one.alias("now"), zero.alias("j"), zero.alias("sum")),
        lambda a, power: F.struct(a["now"].alias("before"), (F.col("u") * a["now"] - a["j"] * a["before"]).alias("now"),
                                  (a["j"] + 1).alias("j"), (a["sum"] + power * a["now"]).alias("sum")), lambda a: a["sum"])
    shares = near.withColumn("u", u).groupBy("point").agg(F.sum(series * F.exp(-F.col("u") * F.col("u") / 2)).alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return spark.range(points).withColumnRenamed("id", "point").join(shares, "point", "left").select(
        F.col("point").cast("int").alias("point"), (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
        F.greatest(F.coalesce("k", zero) * F.lit(norm), zero).alias("density"))


def scatter_points(df: DataFrame, x: str, y: str, name: str = "count") -> DataFrame:
    """Distinct (x, y) pairs with how often each occurs; rows with a null in either are left out."""
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(x, y).agg(F.count(F.lit(1)).alias(name)))


#: Cells of the scatter plot are cut while they hold more than this percentage of all points and are wider than the limit.
DENSE_PERCENT, FINEST = 1, 0.125


def scatter_cells(df: DataFrame, x: str, y: str) -> DataFrame:
    """Square cells that cover all points (x, y), finer where points are dense, with the points in each.

    The first cell reaches from -2^k to 2^k, the smallest that holds all points. A cell includes its lower
    bounds. Fewer than a hundred cells of one size can be dense, so the result stays small however many
    points there are, and the dense cells are known to fit a broadcast. Rows with a null, or an infinite or
    undefined x or y, are no points.
    """
    finite = lambda c: F.abs(F.col(c).cast("double")) < F.lit(math.inf)
    points = (df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(finite("x") & finite("y"))
              .groupBy("x", "y").agg(F.count("*").alias("n")))
    total, low, high = points.agg(F.sum("n"), F.min(F.least("x", "y")), F.max(F.greatest("x", "y"))).first()
    k = next(k for k in range(1025) if total is None or -2.0**k <= low and (k == 1024 or high < 2.0**k))
    widths = [2.0**k]
    while widths[-1] > FINEST:
        widths.append(widths[-1] / 2)

    def lower(c: str, width: Column) -> Column:
        """The multiple of ``width`` at or below a value; every step is exact, as widths are powers of two."""
        rest = F.col(c) % width
        return F.col(c) - rest - F.when(rest < 0, width).otherwise(0.0)

    # Widths halve from 2^k on; the first cell, twice as wide, is added by hand.
    cells = (points.withColumn("width", F.explode(F.array(*map(F.lit, widths))))
             .groupBy("width", lower("x", F.col("width")).alias("x"), lower("y", F.col("width")).alias("y"))
             .agg(F.sum("n").alias("n")))
    dense = (F.col("n") * 100 > DENSE_PERCENT * (total or 0)) & (F.col("width") > FINEST)
    parents = cells.where(dense).select((F.col("width") / 2).alias("width"), F.col("x").alias("px"), F.col("y").alias("py"))
    inside = cells.withColumns({"px": lower("x", F.col("width") * 2), "py": lower("y", F.col("width") * 2)})
    first = F.col("width") == widths[0]
    leaves = inside.where(~dense & ~first).join(F.broadcast(parents), ["width", "px", "py"], "left_semi").select("width", "x", "y", "n")
    return leaves.union(cells.where(~dense & first)).select(
        F.col("x").alias("x_from"), (F.col("x") + F.col("width")).alias("x_to"), F.col("y").alias("y_from"),
        (F.col("y") + F.col("width")).alias("y_to"), F.col("n").alias("count"))
