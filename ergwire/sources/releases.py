"""Tables that are published together, and only after a check.

Every release writes its tables to a folder of its own. When they are complete
and checked, one small row in ``releases`` makes them current. Readers follow
the newest row, so they see all tables of a release or none, and a release
that fails leaves the one before it in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "number long, folder string"


def _current(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        newest = spark.read.schema(_SCHEMA).parquet(f"{root}/releases").agg(F.max(F.struct("number", "folder"))).first()[0]
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise
    return newest and (newest["number"], newest["folder"])


def publish(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], check: Callable[[dict[str, DataFrame]], None]
) -> None:
    """Write ``tables``, call ``check`` with what was written, and make them current unless it raises."""
    folder = uuid.uuid4().hex
    written = {}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{root}/{folder}/{name}")
    check(written)
    number = (_current(spark, root) or (0, ""))[0] + 1
    spark.createDataFrame([(number, folder)], _SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the newest release, or None before the first one."""
    current = _current(spark, root)
    return current and spark.read.parquet(f"{root}/{current[1]}/{name}")
