"""Rate response parsing against Python's json module."""

import datetime as dt
import json
import math

import pandas as pd
import pytest

from tillroll.plans import analysis


def py_check(body):
    if body is None:
        return "null_body", None
    try:
        v = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    return None, len(v)


def py_date(key):
    try:
        return dt.date.fromisoformat(key[:10]) if len(key) >= 10 and key[4] == "-" and key[7] == "-" else None
    except ValueError:
        return None


def num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


@pytest.fixture(scope="module")
def payloads(sf001):
    return pd.read_parquet(f"{sf001}/rate_payloads.parquet")


def test_parse_payloads(spark, sf001, payloads):
    got = {r["fetch_id"]: r for r in analysis.parse_rate_payloads(spark, sf001).collect()}
    assert len(got) == len(payloads)
    for fid, status, body in zip(payloads["fetch_id"], payloads["status"], payloads["body"]):
        reason, members = py_check(body)
        r = got[fid]
        assert (r["reason"], r["members"], r["is_object"], r["status"]) == (reason, members, reason is None, status)


def test_columns_to_rows(spark, sf001, payloads):
    want = set()
    for fid, status, body in zip(payloads["fetch_id"], payloads["status"], payloads["body"]):
        if status != 200 or py_check(body)[0] is not None:
            continue
        obj = json.loads(body)
        rate = obj.get("Rate") if isinstance(obj.get("Rate"), dict) else {}
        change = obj.get("Change") if isinstance(obj.get("Change"), dict) else {}
        for k in set(rate) | set(change):
            want.add((fid, k, py_date(k), num(rate.get(k)), num(change.get(k))))
    got = {tuple(r) for r in analysis.rate_columns_to_rows(spark, sf001).collect()}
    assert got == want


def test_resolved_rates(spark, sf001, payloads):
    best = {}
    for fid, at, status, body in zip(payloads["fetch_id"], payloads["fetched_at"], payloads["status"], payloads["body"]):
        if status != 200 or py_check(body)[0] is not None:
            continue
        rate = json.loads(body).get("Rate")
        if not isinstance(rate, dict):
            continue
        for k, v in rate.items():
            d, x = py_date(k), num(v)
            if d is None or x is None or math.isnan(x):
                continue
            if d not in best or (at, fid) > best[d][0]:
                best[d] = ((at, fid), x)
    got = {r["date"]: r["Rate"] for r in analysis.daily_rates(spark, sf001).collect()}
    assert got == {d: x for d, (_, x) in best.items()}


def test_repeated_keys_are_valid_json(spark):
    from tillroll.operators.rates import check_payloads, resolve_daily_rates
    when = dt.datetime(2011, 1, 5)
    bodies = ['{"a": 1, "a": 2}', '{"Rate": {"2011-01-03": 48.5, "2011-01-03": 49.5, "2011-01-04": 50}}']
    rows = spark.createDataFrame([(i, "u", when, 200, b) for i, b in enumerate(bodies)],
                                 "fetch_id long, url string, fetched_at timestamp_ntz, status int, body string")
    assert [(r.reason, r.members) for r in check_payloads(rows).orderBy("fetch_id").collect()] == [(None, 1), (None, 1)]
    got = {r.date: r.Rate for r in resolve_daily_rates(rows).collect()}
    assert got == {dt.date(2011, 1, 3): 49.5, dt.date(2011, 1, 4): 50.0}
