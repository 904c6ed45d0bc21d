"""Fetching listing pages and station files over HTTP as a Spark job.

A table of URLs is spread over a bounded number of partitions (which caps the load on the host)
and each partition fetches its URLs with one HTTP session, keeping status, error text, body and
fetch time for every URL. A failed fetch is a row with a NULL status and the error, never a
missing row. Fetching is a side effect: write the result before reusing it, because a repeated
action or a retried task fetches again.

The fetch function is a parameter, so tests and offline runs can inject their own (``file://``
URLs are served by the default fetcher too).
"""

from __future__ import annotations

import sys
import time

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, status int, error string, fetched_at timestamp_ntz, content binary"


def default_fetcher(timeout: float, retries: int = 1):
    """A fetcher ``url -> (status, error, body)`` using one ``requests`` session per task."""

    def make():
        import urllib.request

        try:
            import requests
        except ImportError:
            requests = None
        session = requests.Session() if requests is not None else None

        def fetch(url: str):
            last = None
            for attempt in range(retries + 1):
                try:
                    if url.startswith("file://") or session is None:
                        with urllib.request.urlopen(url, timeout=timeout) as r:
                            return getattr(r, "status", None) or 200, None, r.read()
                    r = session.get(url, timeout=timeout)
                    return r.status_code, None, r.content
                except Exception as exc:
                    last = f"{type(exc).__name__}: {exc}"
                    time.sleep(min(2 ** attempt, 5) if attempt < retries else 0)
            return None, last, None

        return fetch

    return make


def _fetch_partitions(make_fetcher, url_col: str):
    def run(batches):
        fetch = make_fetcher()
        for pdf in batches:
            for url in pdf[url_col]:
                status, error, body = fetch(url)
                row = (url, status, error, pd.Timestamp.now(), body)
                yield pd.DataFrame([row], columns=["url", "status", "error", "fetched_at", "content"])

    return run


def fetch_urls(urls: DataFrame, url_col: str = "url", timeout: float = 30.0,
               partitions: int = 4, make_fetcher=None) -> DataFrame:
    """Fetch each distinct URL once: ``url, status, error, fetched_at, content``.

    ``partitions`` bounds how many fetches run at once across the cluster.
    """
    make_fetcher = make_fetcher or default_fetcher(timeout)
    distinct = urls.select(F.col(url_col).alias("url")).distinct().repartition(partitions, "url")
    return distinct.mapInPandas(_fetch_partitions(make_fetcher, "url"), FETCH_SCHEMA)
