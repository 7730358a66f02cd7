"""The stored article table: a Parquet folder with url as its business key.

Parquet has no constraints or in-place updates, so the store keeps these
rules itself:

* **append** writes only rows whose url is not stored yet. The new rows
  are materialized with a reliable checkpoint *before* the write, so the
  anti join is not re-evaluated against the grown table afterwards and
  the returned rows and count are exactly what was written.
* **rewrite** (for updates by id) checkpoints the new version first,
  which cuts its lineage to the files it is about to replace, then
  overwrites the folder.
* **layout**: appended and rewritten rows are sorted by publication time, so
  that a scan for some dates skips most files and row groups.
* **add column** appends an empty file carrying the wider schema; old
  files read the new column as NULL through the declared schema, so no
  stored row is rewritten.

One writer at a time is assumed, as with any plain file table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergwire import schemas
from ergwire.session import checkpoint_root
from ergwire.sources.tables import read_articles_stored


@dataclass
class WriteResult:
    written: int
    rows: DataFrame


def _by_time(rows: DataFrame) -> DataFrame:
    """Rows dealt and sorted by publication time; ids split times that many rows share."""
    order = [F.col("published_at"), F.col("id")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


class ArticleStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- reading

    def read(self) -> DataFrame | None:
        """Stored rows (text columns), or None when the table does not exist."""
        return read_articles_stored(self.spark, self.path)

    def read_or_empty(self) -> DataFrame:
        stored = self.read()
        if stored is None:
            return self.spark.createDataFrame([], schemas.ARTICLES_STORED)
        return stored

    def physical_columns(self) -> list[str]:
        """Column names as written in the files (merged over all files)."""
        return self.spark.read.option("mergeSchema", "true").parquet(self.path).columns

    # -- writing

    @classmethod
    def create_from(cls, spark: SparkSession, path: str, rows: DataFrame) -> ArticleStore:
        """A new store at ``path`` holding ``rows`` (in stored shape)."""
        rows.select(*schemas.ARTICLE_COLUMNS).write.mode("errorifexists").parquet(path)
        return cls(spark, path)

    def append_new(self, rows: DataFrame) -> WriteResult:
        """Append rows whose url is not stored; NULL urls are never written."""
        candidates = rows.where(F.col("url").isNotNull())
        stored = self.read()
        if stored is not None:
            candidates = candidates.join(stored.select("url"), "url", "left_anti")
        checkpoint_root(self.spark)
        fixed = candidates.select(*schemas.ARTICLE_COLUMNS).checkpoint(eager=True)
        written = fixed.count()
        if written:
            _by_time(fixed).write.mode("append").parquet(self.path)
        return WriteResult(written, fixed)

    def rewrite(self, new_version: DataFrame) -> DataFrame:
        """Replace the whole table with ``new_version`` (derived from it).

        ``new_version`` may carry extra columns (for example a per-row
        flag for the caller's report); only the stored columns are
        written. Returns the materialized new version, extras included.
        """
        checkpoint_root(self.spark)
        fixed = new_version.checkpoint(eager=True)
        _by_time(fixed.select(*schemas.ARTICLE_COLUMNS)).write.mode("overwrite").parquet(self.path)
        return fixed

    def add_content_column(self) -> bool:
        """Add the nullable ``content`` column unless present; returns True if added."""
        if "content" in self.physical_columns():
            return False
        empty = self.spark.createDataFrame([], schemas.ARTICLES_STORED)
        empty.coalesce(1).write.mode("append").parquet(self.path)
        return True

    def max_id(self) -> int:
        stored = self.read()
        if stored is None:
            return 0
        value = stored.agg(F.max("id")).first()[0]
        return int(value) if value is not None else 0
