"""Table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.llm.words import slices
from lapsewatch.session import new_run_dir

# Words are runs of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]+"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def words_of(text: str | Column) -> Column:
    """The words of a text column, in order; none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


# Removes a query's shuffle files once it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# How much of a table Python gets at once.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession):
    """A context in which tables are written with few megabytes of text in Python at once.

    By default a task hands over 10,000 rows or 64 MB, and holds them several times on the way.
    """
    return _setting(spark, _BATCH_BYTES, "4m")


def _written(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` written to a new folder and read back, and that folder."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    with _setting(spark, _CLEAN_UP, "true"):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and continue from the files.

    Cuts the lineage, so later steps and retries after a lost executor read
    the files instead of computing the rows again. What was shuffled to make
    them isn't needed any more and leaves the disks at once.
    """
    return _written(df, job)[0]


class Stages:
    """Staged tables of one computation, which it removes when nothing reads them any more."""

    def __init__(self) -> None:
        self._paths: list[tuple[SparkSession, str]] = []

    def stage(self, df: DataFrame, job: str) -> DataFrame:
        """Like :func:`staged`, but the files last until :meth:`clear`."""
        found, path = _written(df, job)
        self._paths.append((df.sparkSession, path))
        return found

    def clear(self) -> None:
        """Remove the folders that :meth:`stage` made so far."""
        for spark, path in self._paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._paths = []


def packed(df: DataFrame, **keys: Column) -> DataFrame:
    """``df`` with all its columns inside the struct ``row``, beside ``keys``.

    Joins on the keys then can't clash with any column of the caller.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.struct(*columns).alias("row"), *[v.alias(k) for k, v in keys.items()])


def unpacked(df: DataFrame, added: Iterable[str], replaced: Iterable[str] = ()) -> DataFrame:
    """The columns inside ``row`` followed by ``added``.

    A caller's column of an added name gives way to the added one; columns
    named in ``replaced`` take their new value in their old place.
    """
    added, replaced = list(added), set(replaced)
    inside = df.schema["row"].dataType.fieldNames()
    kept = [F.col(f"`{c}`") if c in replaced else F.col(f"row.`{c}`").alias(c)
            for c in inside if c not in added]
    return df.select(*kept, *added)


def with_columns_in_arrow(df: DataFrame, text: str, added: str, compute: Callable) -> DataFrame:
    """``df`` plus columns that ``compute`` makes from slices of the text column.

    ``added`` is the schema of the new columns; ``compute`` takes an Arrow
    text column and returns their arrays. Rows leave a task in slices of a
    few megabytes of text, however long the lists made from them are.
    """
    new = StructType.fromDDL(added)
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in new.fieldNames()])
    at, schema = kept.columns.index(text), StructType([*kept.schema.fields, *new.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(at)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(at))],
                                                 schema.fieldNames())

    return kept.mapInArrow(run, schema)


def paired(hashes: str, distance: int, other: str | None = None) -> Column:
    """Hashes of each element together with the one ``distance`` places later.

    From hashes of single words these give hashes of 2, 4 and 8 words. The
    arguments name columns, not expressions, so that nothing is computed anew
    for each element.
    """
    later = F.col(other or hashes)
    return F.transform(
        F.slice(F.col(hashes), 1, F.greatest(F.size(later) - distance, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(later, i + distance)))
