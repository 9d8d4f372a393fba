"""Lasting tables as plain Parquet folders, and Avro extracts.

Parquet has no keyed write. A merge therefore reads only the partitions that
its rows belong to, keeps the newest write of every key there, and replaces
these partitions by Spark's dynamic partition overwrite. A job that stops
half-way and runs again leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder with its declared schema; an empty table if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# How many partitions a task writes side by side before it sorts its rows by partition.
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int = 64) -> Iterator[None]:
    """Tasks that write up to so many partitions don't sort their rows, which would spill whole tables to disk."""
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


def keep_newest(current: DataFrame, incoming: DataFrame, keys: list[str], written: str) -> DataFrame:
    """Keyed merge by write time: the row with the greatest ``written`` stays, ``incoming`` if equal."""
    rest = [c for c in current.columns if c not in keys]
    both = current.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
    newest = both.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(written, "_new")).alias("_v"))
    return newest.select(*keys, "_v.*").select(*current.columns)


@dataclass(frozen=True)
class Layout:
    """Columns of a lasting table, what it is partitioned by, its key, and which column dates a write.

    ``part`` names a column of the table or, with ``part_value``, one that is
    computed for the layout only.
    """

    schema: T.StructType
    keys: tuple[str, ...] = ()
    written: str | None = None
    part: str | None = None
    part_value: Column | None = None

    @property
    def stored(self) -> T.StructType:
        """The schema of the files, computed partition included."""
        return self.schema if self.part_value is None else T.StructType([*self.schema, T.StructField(self.part, T.IntegerType())])


class StoredTable:
    """One lasting table at ``path``; ``stage`` writes rows aside and reads them back."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout, stage: Callable[[DataFrame, str], DataFrame]):
        self.spark, self.path, self.layout, self.stage = spark, path, layout, stage

    def _write(self, rows: DataFrame, mode: str, partitions: str = "static") -> None:
        rows = self._placed(rows)
        if self.layout.part:
            # Few files for a partition, several for a very large one.
            rows = rows.hint("rebalance", self.layout.part)
        writer = rows.write.mode(mode).option("partitionOverwriteMode", partitions)
        (writer.partitionBy(self.layout.part) if self.layout.part else writer).parquet(self.path)

    def _placed(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.layout.schema.fieldNames())
        return rows if self.layout.part_value is None else rows.withColumn(self.layout.part, self.layout.part_value)

    def _stored(self) -> DataFrame:
        return read_folder(self.spark, self.path, self.layout.stored)

    def read(self) -> DataFrame:
        """The table as it is now; empty before the first write."""
        return self._stored().select(*self.layout.schema.fieldNames())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Empty the table, refill it with ``rows`` and return it read back."""
        self._write(rows, "overwrite")
        return self.read()

    def clear(self) -> None:
        """Empty the table."""
        self._write(self.spark.createDataFrame([], self.layout.schema), "overwrite")

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows and return the table read back."""
        self._write(rows, "append")
        return self.read()

    def replace_parts(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` belong to; others stay untouched."""
        self._write(rows, "overwrite", "dynamic")

    def merge(self, rows: DataFrame) -> DataFrame:
        """Add rows by key: the newest write of each key stays. Reads and writes only the partitions of ``rows``."""
        part = self.layout.part
        touched = [r[0] for r in self._placed(rows).select(part).distinct().collect()]
        current = self._stored().where(F.col(part).isin(touched)).select(*self.layout.schema.fieldNames())
        merged = keep_newest(current, rows.select(*current.columns), list(self.layout.keys), self.layout.written)
        # Staged first: a partition can't be replaced while it is read.
        self.replace_parts(self.stage(merged, "merged_parts"))
        return self.read()


def write_avro(df: DataFrame, path: str) -> None:
    """Export ``df`` as an Avro file set (the schema travels in every file)."""
    df.write.mode("errorifexists").format(AVRO).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Load an Avro file set with its embedded schema."""
    return spark.read.format(AVRO).load(path)
