"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import spare


def running_total(df: DataFrame, group: str, span: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``span`` cuts each group into consecutive pieces of the order: a row of a lower span comes
    before every row of a higher one. The spans are summed first, so one task sorts one span and
    never a whole group, however large it is. ``group`` and ``span`` must not be null. ``df`` is
    read twice, so it should be cheap to compute again and give the same rows each time.
    """
    before, = spare(df, "before_span")
    earlier = Window.partitionBy(group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(group, span).agg(F.sum(value).alias(before))
               .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    inside = Window.partitionBy(group, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(offsets, [group, span])
            .withColumn(name, F.col(before) + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop(before))
