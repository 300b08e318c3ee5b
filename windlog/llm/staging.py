"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from windlog.session import new_run_dir

#: Folder of each table that ``staged`` wrote, and the folders written since ``settled`` began.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SINCE: ContextVar[list[str] | None] = ContextVar("since", default=None)

CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def clean_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each job in the block when the job has ended."""
    before = spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_CONF, before)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that read the table, not the jobs that made it.
    Nothing reads the shuffle files of these jobs again, so Spark drops them once the table is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    with clean_shuffles(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    if (since := _SINCE.get()) is not None:
        since.append(path)
    return table


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``staged`` wrote, once nothing that is still to run reads them."""
    for table in tables:
        _remove(table.sparkSession, _FOLDERS.pop(table))


def settled(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Write the table that ``make`` returns, then remove all tables staged on the way to it."""
    token = _SINCE.set([])
    try:
        table = staged(make(), purpose)
        made = _SINCE.get()
        for path in made[:-1]:
            _remove(spark, path)
    finally:
        _SINCE.reset(token)
    return table


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
