"""URL filtering by host and path rules, and by a logistic regression on hashed character n-grams."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import spare
from tillroll.session import ship_package
from tillroll.sources.tables import read_table

#: Lengths of the character n-grams, and the number of weights that they are hashed to.
GRAMS, BUCKETS = (3, 4, 5), 1 << 16
#: At most this many labelled URLs are learnt from; it bounds what the training holds in memory.
TRAINING_URLS = 10_000

#: Rules on a host and its subdomains, and the start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: list[str]) -> Column:
    """The longest rule that fits, or null. ``org/fr/`` fits ``org`` and its subdomains, below ``/fr/``."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return (((F.col(host) == name) | F.endswith(F.col(host), F.lit("." + name)))
                & F.startswith(F.col(path), F.lit("/" + start)))

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), F.lit(r)) for r in longest_first])


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every character n-gram of ``texts``, in bytes."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    owners, buckets = [], []
    for n in GRAMS:
        count = max(len(data) - n + 1, 0)
        code = np.full(count, n, dtype=np.uint64)
        for k in range(n):
            code = (code * np.uint64(257) + data[k:k + count]) % np.uint64((1 << 31) - 1)
        inside = owner[:count] == owner[n - 1:]
        owners.append(owner[:count][inside])
        buckets.append((code[inside] * np.uint64(2654435761) % np.uint64(1 << 32) >> np.uint64(16)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def margins(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The log-odds of each text: its bias and the mean weight of its n-grams, scaled by their root."""
    owner, bucket = gram_buckets(texts)
    n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    return weights[-1] + np.bincount(owner, weights[bucket], minlength=len(texts)) / np.sqrt(n)


def train(texts: list[str], labels: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights of the n-gram buckets, then the bias, by accelerated gradient descent.

    Without rows all weights are 0, and so is every log-odds.
    """
    weights = np.zeros(BUCKETS + 1)
    if not len(texts):
        return weights
    owner, bucket = gram_buckets(texts)
    n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    scale, ahead = 1 / np.sqrt(n), weights.copy()
    for step in range(steps):
        log_odds = ahead[-1] + np.bincount(owner, ahead[bucket], minlength=len(texts)) * scale
        error = 1 / (1 + np.exp(-log_odds)) - labels
        slope = np.append(np.bincount(bucket, (error * scale)[owner], minlength=BUCKETS), error.sum()) / len(texts)
        slope[:-1] += penalty * ahead[:-1]
        new = ahead - 2 * slope
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def judge_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest rule that fits a URL decides. The others are judged by a model of how the rules
    label URLs, learnt from a small table of labelled ones: at most ``TRAINING_URLS`` distinct
    hosts and paths, chosen by hash. Where no rule fits any URL, they are all allowed.

    A null URL, or one without ``://``, has an empty host and path. Columns of ``pages`` that have
    the names of the results are replaced.
    """
    ship_package(pages.sparkSession)
    source, = spare(pages, "judged_url")
    named = (pages.withColumn(source, F.col(url_column)).withColumns({"host": host_of(source), "path": path_of(source)})
             .withColumn("rule", matching_rule("host", "path", list(rules))))
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    sample = (named.filter(F.col("rule").isNotNull()).select("host", "path", "rule").distinct()
              .orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_URLS).collect())
    weights = train([r["host"] + r["path"] for r in sample],
                    np.array([rules[r["rule"]] == "block" for r in sample], dtype=float)).astype(np.float32)

    @F.pandas_udf("boolean")
    def blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(margins(list(hosts + paths), weights) > 0)

    model = F.when(blocked("host", "path"), "block").otherwise("allow")
    return (named.withColumn("verdict", F.coalesce(by_rule, model))
            .select(*[c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")],
                    "host", "path", "rule", "verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep or block the URL of each row of ``pages``, under ``RULES``."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES).select(
        "page_id", "host", "path", "rule", "verdict")
