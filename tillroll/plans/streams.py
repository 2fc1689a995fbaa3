"""Streaming jobs run to completion over the tables in ``data_dir`` (available-now trigger).

Each job streams a table's files (``files_per_batch`` at a time), writes checkpointed sinks in a
fresh run folder under the shared folder and returns the final sink content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.rates import resolve_daily_rates
from tillroll.plans.sales import rate_payloads
from tillroll.session import broadcast_if_small, run_dir
from tillroll.sources.tables import stream_table
from tillroll.streaming import jobs


def stream_cleanse_sales(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliveries cleansed as a stream into a valid-sales sink and a quarantine sink."""
    base = run_dir(spark, "stream_cleanse_sales")
    stream = stream_table(spark, data_dir, "retail_arrivals", files_per_batch)
    jobs.await_all(*jobs.start_cleanse(stream, f"{base}/valid", f"{base}/rejected", f"{base}/checkpoints"))
    return spark.read.parquet(f"{base}/valid")


def stream_convert_sales(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliveries without redeliveries, converted to baht, appended to a checkpointed sink."""
    base = run_dir(spark, "stream_convert_sales")
    rates = resolve_daily_rates(rate_payloads(spark, data_dir))
    rates.write.parquet(f"{base}/rates")
    daily = broadcast_if_small(spark.read.parquet(f"{base}/rates"))
    stream = stream_table(spark, data_dir, "retail_arrivals", files_per_batch)
    jobs.await_all(jobs.start_convert(stream, daily, f"{base}/converted", f"{base}/checkpoint"))
    return jobs.converted_rows(spark, f"{base}/converted")


def stream_daily_country_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running delivered-line counts per invoice day and country, late lines included."""
    base = run_dir(spark, "stream_daily_country_counts")
    stream = stream_table(spark, data_dir, "retail_arrivals", files_per_batch)
    q, result = jobs.start_daily_country_counts(spark, stream, f"{base}/state", f"{base}/checkpoint")
    jobs.await_all(q)
    return result()


def stream_latest_rates(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The current daily rate table maintained from a stream of rate responses."""
    base = run_dir(spark, "stream_latest_rates")
    stream = stream_table(spark, data_dir, "rate_payloads", files_per_batch)
    q, table = jobs.start_latest_rates(spark, stream, f"{base}/rates", f"{base}/checkpoint")
    jobs.await_all(q)
    return table.read().select("date", "Rate", "fetched_at", "fetch_id")
