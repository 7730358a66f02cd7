"""CSV export with a header, RFC 4180 quoting and no index column.

Spark's CSV writer escapes quotes with a backslash and writes ``""`` for
empty strings by default; here quotes are doubled and NULL and '' are
both written as an empty field. Files are written in parallel, one per
partition; the folder is the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV files under ``folder`` (which must not exist yet)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an export back: header used, quoted line breaks kept."""
    return (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', multiLine="true", nullValue="", emptyValue="",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(folder)
    )
