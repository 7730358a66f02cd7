"""Requests to one host are shared by tasks and keep to its rate."""

import time

from pyspark import TaskContext
from pyspark.sql import functions as F

from ergwire.sources import fetch


def test_a_large_host_is_shared_within_its_rate(spark):
    def fake_transport(url, timeout):
        return 200, f"{TaskContext.get().partitionId()} {time.monotonic()}"

    urls = spark.range(60).select(F.concat(F.lit("http://large.example/"), "id").alias("url")).union(
        spark.range(5).select(F.concat(F.lit("http://small"), "id", F.lit(".example/")).alias("url"))
    )
    rows = fetch.fetch_urls(urls, fake_transport, partitions=4, rate=30.0).collect()
    assert len({row["url"] for row in rows}) == len(rows) == 65
    times = {}
    for row in rows:
        if "large" in row["url"]:
            task, at = row["body"].split()
            times.setdefault(task, []).append(float(at))
    assert len(times) == 4
    for one in times.values():
        # Each of the four tasks has every fourth turn.
        assert max(one) - min(one) >= (len(one) - 1) * 4 / 30 - 0.1


def test_turns_of_a_host_are_all_different(spark):
    urls = spark.range(500).select(F.concat(F.lit("http://h"), F.expr("id % 3"), F.lit("/"), "id").alias("url"))
    turns = fetch.with_turns(urls, 7).groupBy(F.regexp_extract("url", "h([0-9])/", 1), "turn").count()
    assert turns.where("count > 1").isEmpty() and turns.count() == 500
    assert fetch.with_turns(urls.limit(1), 7).first()["turn"] == 0
