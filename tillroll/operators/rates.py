"""Daily GBP to THB rates from raw API responses.

A response counts when its status is 200 and its body is a complete JSON object. Its ``Rate``
member maps date keys (first ten characters are the date) to numbers. For each date the value of
the latest fetch wins, ties broken by the larger fetch id, so repeated or reordered fetches agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.jsonbody import body_check, key_date, number_of, rate_members


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Every response with ``is_object``, ``reason`` and ``members`` (top-level key count)."""
    chk = body_check("body")
    return payloads.select("*", chk["reason"].alias("reason"), chk["is_object"].alias("is_object"),
                           chk["members"].alias("members"))


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Responses with status 200 and a JSON-object body."""
    return check_payloads(payloads).where((F.col("status") == 200) & F.col("is_object"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantine: responses that do not count, with ``fetch_id`` and the reason."""
    chk = check_payloads(payloads)
    reason = F.when(F.col("status") != 200, F.concat(F.lit("status_"), F.col("status").cast("string"))) \
        .otherwise(F.col("reason"))
    return (chk.where(~((F.col("status") == 200) & F.col("is_object")))
            .select("fetch_id", "url", "fetched_at", "status", reason.alias("reason"), "body"))


def rate_observations(payloads: DataFrame, member: str = "Rate") -> DataFrame:
    """One row per usable (response, date) value: fetch_id, fetched_at, date, Rate."""
    obs = usable_payloads(payloads).select(
        "fetch_id", "fetched_at", F.explode(rate_members("body", member)).alias("m"))
    return (obs.select("fetch_id", "fetched_at", F.col("m.date").alias("date"), F.col("m.rate").alias("Rate"))
            .where(F.col("date").isNotNull() & F.col("Rate").isNotNull()))


def resolve_daily_rates(payloads: DataFrame, with_source: bool = False) -> DataFrame:
    """One row per date with a rate: the value of the latest fetch (then larger fetch id)."""
    obs = rate_observations(payloads)
    win = F.max_by(F.struct("Rate", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id"))
    out = obs.groupBy("date").agg(win.alias("w"))
    cols = [F.col("date"), F.col("w.Rate").alias("Rate")]
    if with_source:
        cols += [F.col("w.fetched_at").alias("fetched_at"), F.col("w.fetch_id").alias("fetch_id")]
    return out.select(*cols)


def rate_revisions(payloads: DataFrame) -> DataFrame:
    """Dates whose responses disagree: response count, distinct values, extremes and the winner."""
    obs = rate_observations(payloads)
    return (obs.groupBy("date").agg(
        F.count_distinct("fetch_id").alias("responses"),
        F.count_distinct("Rate").alias("values"),
        F.min("Rate").alias("min_rate"),
        F.max("Rate").alias("max_rate"),
        F.max_by("Rate", F.struct("fetched_at", "fetch_id")).alias("latest_rate"),
    ).where(F.col("values") >= 2))


def columns_to_rows(payloads: DataFrame, members: tuple[str, ...] = ("Rate", "Change")) -> DataFrame:
    """Column-oriented bodies to one row per (fetch_id, key) over the union of the members' keys.

    Each body is parsed once. Of a key that a member repeats, the last value counts.
    """
    parsed = F.from_json("body", ", ".join(f"`{m}` map<string, variant>" for m in members))

    def entries(member: str) -> Column:
        return F.transform(
            F.coalesce(F.map_entries(F.col("parsed")[member]), F.array().cast("array<struct<key: string, value: variant>>")),
            lambda e, place: F.struct(F.lit(member).alias("member"), place.alias("place"), e["key"].alias("key"),
                                      number_of(e["value"]).alias("value")))

    values = usable_payloads(payloads).select("fetch_id", parsed.alias("parsed")).select("fetch_id", F.inline(F.concat(*map(entries, members))))
    of = lambda m, c: F.when(F.col("member") == m, F.col(c))
    return values.groupBy("fetch_id", "key").agg(*[F.max_by(of(m, "value"), of(m, "place")).alias(m) for m in members]).select(
        "fetch_id", "key", key_date(F.col("key")).alias("date"), *members)
