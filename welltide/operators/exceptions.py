"""One record shape for every data-quality finding.

Checks return rows of (table_name, record_key, exception_category,
exception_code, severity, message); the exception log adds run columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXCEPTION_COLUMNS = ["table_name", "record_key", "exception_category",
                     "exception_code", "severity", "message"]

EXCEPTION_SCHEMA = ("table_name string, record_key string, exception_category string, "
                    "exception_code string, severity string, message string")


def exception_rows(df: DataFrame, table_name: str, record_key: Column, category: str,
                   code: str, severity: str, message: Column | str) -> DataFrame:
    """Project flagged rows of ``df`` into exception records."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.select(
        F.lit(table_name).alias("table_name"),
        record_key.cast("string").alias("record_key"),
        F.lit(category).alias("exception_category"),
        F.lit(code).alias("exception_code"),
        F.lit(severity).alias("severity"),
        msg.cast("string").alias("message"),
    )


def empty_exceptions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EXCEPTION_SCHEMA)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
