"""Read the landed monitoring tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlog.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table as Parquet, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a result as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def log_records(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    """Raw topic records: partition, offset, broker_ts, value.

    ``spread`` is for jobs that parse every payload; jobs that pick a few
    records first (by key) read the scan as it is, so only those records move.
    """
    df = read_table(spark, tables_dir, "log_records")
    return spread_small_scan(df) if spread else df


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    Parsing payloads is CPU-bound and runs in the scan's tasks. A few large
    row groups give a few tasks however many cores there are, so such a scan
    is spread round-robin first. A large table yields far more splits than
    cores and is left as it is, so this never adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return df
    return df.repartition(cores) if splits < cores else df


def scenario_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scenario_catalog")


def log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_requests")


def error_count_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "error_count_docs")


def request_count_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_count_docs")
