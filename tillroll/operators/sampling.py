"""Fair samples of the rows of each group, the same whatever the order or files of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.hashing import row_hash
from tillroll.session import gather_equal_rows


def sample_groups(df: DataFrame, group: str, size: int) -> DataFrame:
    """``size`` rows of each value of ``group`` (null is one), or all rows of smaller groups.

    Every row has the same chance, copies of a row included. Each gets a random number that depends on its
    values and on which copy it is, and the rows with the smallest numbers are taken; the tasks drop most rows
    before any are shuffled by group. Of n copies only the ``size`` smallest numbers are made, by the gaps
    between them, so a row that repeats without end costs no more than ``size`` rows.
    """
    columns = df.columns
    copies = gather_equal_rows(df).groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count("*").alias("copies of the row"))
    n, seed = F.col("`copies of the row`"), row_hash(columns)
    uniform = lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(2**52)) + 0.5) / 2**52
    gaps = F.transform(F.sequence(F.lit(1), F.least(n, F.lit(size))), lambda i: -F.log(uniform(i)) / (n - i + 1))
    sums = F.aggregate(gaps, F.array().cast("array<double>"),
                       lambda done, gap: F.concat(done, F.array(gap + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0.0)))))
    place = Window.partitionBy(F.col(f"`{group}`")).orderBy("random number", *[F.col(f"`{c}`") for c in columns])
    return (copies.withColumn("random number", F.explode(sums)).withColumn("place in group", F.row_number().over(place))
            .where(F.col("place in group") <= size).select(*[F.col(f"`{c}`") for c in columns]))
