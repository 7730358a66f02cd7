"""Fetch a table of URLs over HTTP: one response row per URL, failures kept as rows.

Requests are made inside ``mapInPandas`` tasks. Every URL has a place in the
queue of its host, and with it the earliest time of its request, so the tasks
that share a large host keep to its request rate without talking to each
other. The transport is injectable (tests and offline runs pass their own). Spark may retry or recompute a
task, so callers land the response table once (write it, then read it)
before using it.
"""

from __future__ import annotations

import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIMEOUT_SECONDS = 15
#: Requests that one host gets in a second.
REQUESTS_PER_SECOND = 20.0
USER_AGENT = "Mozilla/5.0 (compatible; ergwire feed reader)"
RESPONSE_SCHEMA = "url string, status_code int, latency_ms bigint, body string, error string"

# A transport takes (url, timeout) and returns (status_code, body text).
Transport = Callable[[str, float], tuple[int, str]]


#: Responses that a task holds before it hands them on.
CHUNK = 50


def decode_body(raw: bytes, charset: str | None) -> str:
    """Text of a response in its declared charset: the header's, else the XML declaration's, else UTF-8."""
    declared = re.match(rb"""\s*<\?xml[^>]*encoding=["']([\w.-]+)""", raw)
    name = charset or (declared[1].decode("ascii") if declared else "utf-8")
    try:
        return raw.decode(name, errors="replace")
    except LookupError:
        return raw.decode("utf-8", errors="replace")


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Fetch a web address. Other schemes, such as local files, are refused, also after a redirect."""
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.HTTPHandler, urllib.request.HTTPSHandler, urllib.request.HTTPRedirectHandler,
        urllib.request.HTTPDefaultErrorHandler, urllib.request.HTTPErrorProcessor, urllib.request.UnknownHandler,
    ):
        opener.add_handler(handler())
    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    try:
        with opener.open(request, timeout=timeout) as resp:
            return resp.status, decode_body(resp.read(), resp.headers.get_content_charset())
    except urllib.error.HTTPError as err:
        return err.code, decode_body(err.read(), err.headers.get_content_charset())


def _fetcher(transport: Transport, timeout: float, rate: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = time.monotonic()
        for rows in (batch[k : k + CHUNK] for batch in batches for k in range(0, len(batch), CHUNK)):
            out = []
            for url, turn in zip(rows["url"], rows["turn"], strict=True):
                time.sleep(max(0.0, start + turn / rate - time.monotonic()))
                began = time.monotonic()
                try:
                    status, body = transport(url, timeout)
                    error = None
                except Exception as exc:
                    status, body, error = None, None, f"request: {type(exc).__name__}: {exc}"
                latency = int((time.monotonic() - began) * 1000)
                out.append((url, status, latency, body, error))
            yield pd.DataFrame(out, columns=["url", "status_code", "latency_ms", "body", "error"]).astype(
                {"status_code": "Int32", "latency_ms": "int64"}
            )

    return fetch


def with_turns(urls: DataFrame, tasks: int) -> DataFrame:
    """Add each URL's ``task`` and its 0-based ``turn`` among the URLs of its host.

    URLs are dealt to tasks by hash, so a large host spreads over all of them.
    The tasks that share a host take turns: with k of them, each one has every
    k-th turn. Only the number of URLs per host and task is compared, so no task
    sees all URLs of a host.
    """
    host = F.coalesce(F.try_parse_url(F.col("url"), F.lit("HOST")), F.lit(""))
    dealt = urls.select("url", host.alias("host"), F.pmod(F.xxhash64("url"), F.lit(tasks)).cast("int").alias("task"))
    of_host = Window.partitionBy("host")
    shares = dealt.select("host", "task").distinct().select(
        "host", "task", (F.row_number().over(of_host.orderBy("task")) - 1).alias("first"), F.count(F.lit(1)).over(of_host).alias("step")
    )
    number = F.row_number().over(Window.partitionBy("host", "task").orderBy("url")) - 1
    return dealt.withColumn("number", number).join(shares, ["host", "task"]).select(
        "url", "task", (F.col("number") * F.col("step") + F.col("first")).alias("turn")
    )


def fetch_urls(
    urls: DataFrame, transport: Transport = http_get, timeout: float = TIMEOUT_SECONDS, partitions: int | None = None,
    rate: float = REQUESTS_PER_SECOND,
) -> DataFrame:
    """Responses for the distinct URLs in ``urls.url``; a failed request is a row with an error.

    ``partitions`` tasks (default: one for each core) share the requests. A host
    gets at most ``rate`` of them a second on average, however many tasks run.
    """
    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    n = partitions or distinct.sparkSession.sparkContext.defaultParallelism
    queued = with_turns(distinct, n).repartitionByRange(n, "task").sortWithinPartitions("turn").select("url", "turn")
    return queued.mapInPandas(_fetcher(transport, timeout, rate), RESPONSE_SCHEMA)
