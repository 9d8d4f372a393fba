"""Scans of the input tables with declared schemas.

Every table is read with its schema from :mod:`lapsewatch.schemas`, so a
missing column in one file reads as NULL and no type is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_sessions(spark: SparkSession, path: str, date_from: str | None = None,
                  date_to: str | None = None) -> DataFrame:
    """Session shards whose ``date`` (yyyyMMdd text) lies in [date_from, date_to].

    The bounds compare the bare ``date`` column, so a day-partitioned layout
    is pruned to the shards of the range and a single file gets the range
    pushed into its row-group statistics.
    """
    df = spark.read.schema(schemas.WEB_SESSIONS).parquet(path)
    return df.where(date_range(F.col("date"), date_from, date_to))


def date_range(col: Column, date_from: str | None, date_to: str | None) -> Column:
    """Inclusive bounds on a yyyyMMdd text column; a missing bound is open."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (col >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (col <= F.lit(date_to))
    return cond
