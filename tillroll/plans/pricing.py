"""A warehouse table of baht-priced sales, kept current run by run as lines and rates arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.rules import INVOICES_PER_BLOCK, invoice_block, is_valid_sale
from tillroll.operators.rates import rate_observations
from tillroll.plans.loads import CURRENT_COLUMNS, DELIVERY_ORDER, LINE_KEYS
from tillroll.plans.sales import rate_payloads, retail_arrivals
from tillroll.session import broadcast_if_small, run_dir, unique_name
from tillroll.sinks.keyed import PartitionedKeyedTable, latest_rows

VALUES = [c for c in CURRENT_COLUMNS if c not in LINE_KEYS + DELIVERY_ORDER]
PRICED_COLUMNS = [*CURRENT_COLUMNS, "date", "Rate", "rate_fetched_at", "THBPrice"]
#: When the runs of the refresh query happen; the last one takes what is left.
RUNS = ("2010-06-01", "2011-01-01", "2012-01-01", None)


class PricedSales:
    """Current source lines with the rate of their day, in blocks of invoices.

    A version keeps, besides the lines, the daily rates, which days each block has sales on, and how
    far its runs have got. A run takes what has landed since then. It rewrites the blocks with new
    lines and, by way of the days, those with sales whose rate is new or revised, and no others.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, invoices_per_block: int = INVOICES_PER_BLOCK):
        # Rows that one delivery repeats with other values are told apart by these values.
        self.lines = PartitionedKeyedTable(spark, root, name, LINE_KEYS, DELIVERY_ORDER + VALUES,
                                           invoice_block(invoices_per_block))

    def taken_before(self) -> dt.datetime | None:
        """Everything that landed before this time is in the table."""
        progress = self.lines.part("progress")
        return None if progress is None else progress.first()["taken_before"]

    def run(self, deliveries: DataFrame, responses: DataFrame, until: dt.datetime | None = None) -> bool:
        """Take deliveries and rate responses that landed before ``until``; False if no time has passed.

        Without ``until``, everything that has landed is taken. Later landings must have later times.
        """
        since = self.taken_before()
        if until is None:
            last = (deliveries.select(F.max("arrived_at").alias("t")).union(responses.select(F.max("fetched_at")))
                    .agg(F.max("t")).first()[0])
            if last is None:
                return False
            until = last + dt.timedelta(microseconds=1)
        if since is not None and until <= since:
            return False

        def landed(rows: DataFrame, time: str) -> DataFrame:
            rows = rows.where(F.col(time) < F.lit(until.isoformat()).cast("timestamp_ntz"))
            return rows if since is None else rows.where(F.col(time) >= F.lit(since.isoformat()).cast("timestamp_ntz"))

        new = landed(deliveries, "arrived_at").select(*CURRENT_COLUMNS)
        rates, changed = self._rates(landed(responses, "fetched_at"))
        parts, days = self.lines.parts_of(new), self.lines.part("days")
        if days is not None:
            parts = parts.union(days.join(changed, "date", "left_semi").select(self.lines.PART)).distinct()
        old = self.lines.rows_in(parts)
        priced = self._price(self.lines.latest(None if old is None else old.select(*CURRENT_COLUMNS), new), rates)
        places = self.lines.store(priced)
        stored = self.lines.spark.createDataFrame([], priced.schema) if places.isEmpty() else self.lines._rows(places)
        new_days = stored.select(self.lines.partition_of.alias(self.lines.PART), "date").distinct()
        if days is not None:
            new_days = days.join(places, self.lines.PART, "left_anti").unionByName(new_days)
        progress = self.lines.spark.createDataFrame([(until,)], "taken_before timestamp_ntz")
        self.lines.commit(places, [self.lines.versions.next()], rates=rates, days=new_days, progress=progress)
        return True

    def _rates(self, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The daily rates with those of new ``responses``, and the dates whose rate they set or revise."""
        rates, before = rate_observations(responses).select("date", "Rate", "fetched_at", "fetch_id"), self.lines.part("rates")
        if before is not None:
            rates = before.unionByName(rates)
        rates = latest_rows(rates, ["date"], ["fetched_at", "fetch_id", "Rate"])
        return rates, (rates if before is None else rates.subtract(before)).select("date")

    def _price(self, lines: DataFrame, rates: DataFrame) -> DataFrame:
        daily = broadcast_if_small(rates.select("date", "Rate", F.col("fetched_at").alias("rate_fetched_at")))
        return lines.withColumn("date", F.to_date("InvoiceDate")).join(daily, "date", "left").withColumn(
            "THBPrice", F.col("UnitPrice") * F.col("Rate")).select(*PRICED_COLUMNS)

    def read(self) -> DataFrame | None:
        return self.lines.read()


def priced_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced sales after four runs, each of which takes what landed since the one before."""
    table = PricedSales(spark, f"{run_dir(spark, 'priced_sales')}/lines", unique_name("priced_sales"))
    for day in RUNS:
        table.run(retail_arrivals(spark, data_dir), rate_payloads(spark, data_dir),
                  dt.datetime.fromisoformat(day) if day else None)
    return spark.table(table.lines.name).select(*PRICED_COLUMNS)


PRICED_WAREHOUSE_REFRESH_SQL = """
WITH lines AS (
    SELECT * FROM retail_arrivals
    QUALIFY row_number() OVER (PARTITION BY InvoiceNo, line_no ORDER BY arrived_at DESC, extract_id DESC,
        StockCode DESC NULLS LAST, Description DESC NULLS LAST, Quantity DESC NULLS LAST, InvoiceDate DESC NULLS LAST,
        UnitPrice DESC NULLS LAST, CustomerID DESC NULLS LAST, Country DESC NULLS LAST) = 1),
bodies AS (SELECT fetch_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS body
           FROM rate_payloads WHERE status = 200),
members AS (SELECT fetch_id, fetched_at, body->'Rate' AS rates, unnest(json_keys(body->'Rate')) AS key
            FROM bodies WHERE json_type(body) = 'OBJECT'),
rates AS (SELECT try_cast(left(key, 10) AS DATE) AS date, json_extract(rates, '$."' || key || '"')::DOUBLE AS Rate, fetched_at
          FROM members WHERE json_type(rates, '$."' || key || '"') NOT IN ('NULL', 'VARCHAR')
          QUALIFY row_number() OVER (PARTITION BY left(key, 10) ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT l.InvoiceNo, l.line_no, l.StockCode, l.Description, l.Quantity, l.InvoiceDate, l.UnitPrice, l.CustomerID, l.Country,
       l.extract_id, l.arrived_at, l.InvoiceDate::DATE AS date, r.Rate, r.fetched_at AS rate_fetched_at, l.UnitPrice * r.Rate AS THBPrice
FROM lines l LEFT JOIN rates r ON l.InvoiceDate::DATE = r.date
"""


def restate_revenue(deliveries: DataFrame, responses: DataFrame) -> DataFrame:
    """Revenue of each sales month as it was known at each month start: known_at, month, lines, gbp, thb.

    A version of a line counts from the first month start after its delivery to that after the next one. So
    each adds its value at one month start and takes it back at another, and the sums of these changes per day
    are few, however many lines there are. Days get the rate known at the time.
    """
    month = lambda c: F.trunc(c, "month")
    known = F.add_months(month("arrived_at"), 1)
    in_time = latest_rows(deliveries.withColumn("since", known), [*LINE_KEYS, "since"], DELIVERY_ORDER + VALUES)
    ends = F.lead("since").over(Window.partitionBy(*LINE_KEYS).orderBy("since"))
    valid = in_time.withColumn("until", ends).where(is_valid_sale()).withColumn("gbp", F.col("Quantity") * F.col("UnitPrice"))
    change = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("lines"), (F.col("gbp") * sign).alias("gbp"))
    changes = (valid.select(F.to_date("InvoiceDate").alias("date"), F.explode(F.array(change("since", 1), change("until", -1))).alias("c"))
               .select("date", "c.*").where(F.col("at").isNotNull()).groupBy("date", "at").agg(F.sum("lines").alias("lines"), F.sum("gbp").alias("gbp")))
    last = deliveries.agg(F.max(known).alias("last"))
    starts = lambda first: F.explode(F.expr(f"sequence({first}, last, interval 1 month)")).alias("known_at")
    days = (changes.crossJoin(last).select("date", "lines", "gbp", starts("at")).groupBy("date", "known_at")
            .agg(F.sum("lines").alias("lines"), F.sum("gbp").alias("gbp")).where("lines > 0"))
    fetched = rate_observations(responses).crossJoin(last).withColumn("first", F.add_months(month("fetched_at"), 1)).where("first <= last")
    rates = latest_rows(fetched.select("date", "Rate", "fetched_at", "fetch_id", starts("first")), ["date", "known_at"],
                        ["fetched_at", "fetch_id", "Rate"]).select("date", "known_at", "Rate")
    return days.join(rates, ["date", "known_at"], "left").groupBy("known_at", month("date").alias("month")).agg(
        F.sum("lines").alias("lines"), F.sum("gbp").alias("gbp"), F.sum(F.col("gbp") * F.col("Rate")).alias("thb"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sales month's revenue looked at every month start, before late lines and revised rates."""
    return restate_revenue(retail_arrivals(spark, data_dir), rate_payloads(spark, data_dir))


REVENUE_RESTATEMENTS_SQL = """
WITH starts AS (SELECT unnest(generate_series(date_trunc('month', min(arrived_at)) + INTERVAL 1 MONTH,
                                              date_trunc('month', max(arrived_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS known_at
                FROM retail_arrivals),
lines AS (SELECT * FROM starts JOIN retail_arrivals ON arrived_at < known_at
    QUALIFY row_number() OVER (PARTITION BY known_at, InvoiceNo, line_no ORDER BY arrived_at DESC, extract_id DESC,
        StockCode DESC NULLS LAST, Description DESC NULLS LAST, Quantity DESC NULLS LAST, InvoiceDate DESC NULLS LAST,
        UnitPrice DESC NULLS LAST, CustomerID DESC NULLS LAST, Country DESC NULLS LAST) = 1),
bodies AS (SELECT fetch_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS body
           FROM rate_payloads WHERE status = 200),
members AS (SELECT fetch_id, fetched_at, body->'Rate' AS rates, unnest(json_keys(body->'Rate')) AS key
            FROM bodies WHERE json_type(body) = 'OBJECT'),
rates AS (SELECT known_at, try_cast(left(key, 10) AS DATE) AS date, json_extract(rates, '$."' || key || '"')::DOUBLE AS Rate
          FROM starts JOIN members ON fetched_at < known_at WHERE json_type(rates, '$."' || key || '"') NOT IN ('NULL', 'VARCHAR')
          QUALIFY row_number() OVER (PARTITION BY known_at, left(key, 10) ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT l.known_at::DATE AS known_at, date_trunc('month', l.InvoiceDate)::DATE AS month, count(*) AS lines,
       sum(Quantity * UnitPrice) AS gbp, sum(Quantity * UnitPrice * Rate) AS thb
FROM lines l LEFT JOIN rates r ON l.known_at = r.known_at AND l.InvoiceDate::DATE = r.date
WHERE UnitPrice > 0 AND Quantity > 0 GROUP BY 1, 2
"""
