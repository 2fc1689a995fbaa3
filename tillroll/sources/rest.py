"""Fetch a table of URLs on the executors and keep each response's status and body.

Requests run inside ``mapInPandas`` tasks, several at a time per task on a small thread pool
(the work is waiting on the network), so the driver only plans the job. A connection failure or
time-out gives null status and body instead of failing the job; an HTTP error keeps its status
and body text. No authentication, paging or retries.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

from tillroll.session import ship_package

Fetcher = Callable[[str, float], tuple]

OUTPUT_FIELDS = "status int, body string"


def http_get(url: str, timeout: float) -> tuple:
    """GET ``url``; returns (status, body text or None). ``file://`` URLs answer 200 with their content."""
    try:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                data = resp.read()
                status = getattr(resp, "status", None) or 200
        except urllib.error.HTTPError as err:
            data = err.read() if err.fp is not None else None
            status = err.code
    except (http.client.HTTPException, OSError, ValueError):  # also a connection cut inside a body
        return None, None
    if data is None or len(data) == 0 and status != 200:
        return status, None
    return status, data.decode("utf-8", errors="replace")


def fetch_urls(urls: DataFrame, url_col: str = "url", fetch: Fetcher = http_get,
               timeout: float = 30.0, threads: int = 8, partitions: int | None = None) -> DataFrame:
    """Add ``status`` and ``body`` to every row of ``urls`` by requesting its URL on an executor."""
    ship_package(urls.sparkSession)
    if partitions:
        urls = urls.repartition(partitions)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema.fields)
    schema = f"{fields}, {OUTPUT_FIELDS}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                results = list(pool.map(lambda u: fetch(u, timeout) if isinstance(u, str) else (None, None),
                                         pdf[url_col].tolist()))
                out = pdf.copy()
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["body"] = [r[1] for r in results]
                yield out

    return urls.mapInPandas(run, schema)
