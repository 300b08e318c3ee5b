"""The log lake: raw events as JSON lines, and a catalog table over them for ad-hoc SQL."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog.schemas import LOG_FIELD_COMMENTS, LOG_FIELDS, LOG_FIELD_NAMES
from windlog.sources.results import _fs, path_exists

DATABASE = "logs_db"
TABLE = "service_logs"


def lake_rows(parsed: DataFrame, partition_by_date: bool = False) -> DataFrame:
    """The six fields of each parsed event; with ``partition_by_date`` also its event date."""
    cols = [F.col(c) for c in LOG_FIELD_NAMES]
    if partition_by_date:
        cols.append(F.to_date("event_time").alias("event_date"))
    return parsed.select(*cols)


def archive_batch(parsed: DataFrame, location: str, partition_by_date: bool = False) -> None:
    """Append parsed events to the lake as JSON lines (backfill)."""
    writer = lake_rows(parsed, partition_by_date).write.mode("append")
    if partition_by_date:
        writer = writer.partitionBy("event_date")
    writer.json(location)


def _land(rows: DataFrame, location: str, name: str) -> None:
    """Put rows into the lake as the folder ``name``, which appears at once when all of it is written.

    A folder of that name holds these rows already, from a run that failed later; nothing is written over or removed.
    """
    spark = rows.sparkSession
    if path_exists(spark, f"{location}/{name}"):
        return
    attempt = f"{location}/_{name}-{uuid.uuid4().hex}"  # readers pass over names that begin so
    rows.write.json(attempt)
    fs, source = _fs(spark, attempt)
    if not fs.rename(source, spark._jvm.org.apache.hadoop.fs.Path(f"{location}/{name}")):
        raise OSError(f"{attempt} can't be moved to its place in the lake")


def archive_new(records: DataFrame, location: str, received) -> None:
    """Land the records of a batch frame that the lake doesn't hold yet; running it again adds nothing."""
    from windlog.operators.ingest import parse_logs
    from windlog.operators.offsets import RUN_SCHEMA, block_runs, merge_runs, unseen

    known, number = received.latest(), received.next_id()
    known = records.sparkSession.createDataFrame([], RUN_SCHEMA) if known is None else known
    fresh = unseen(records, known)
    if number and fresh.isEmpty():
        return
    _land(lake_rows(parse_logs(fresh, dedupe=False)), location, f"batch-{number:010d}")
    received.write(merge_runs(known, block_runs(records)).coalesce(1), number)


def archive_records(records: DataFrame, location: str, received, checkpoint: str, trigger: dict | None = None):
    """Land every record of a raw stream in the lake as JSON lines, each once, late or not.

    A micro-batch has a folder of its own and lands once, also if it is repeated. ``received`` keeps the offsets that
    have landed; it belongs to this lake and must stay with it.
    """
    from windlog.operators.ingest import parse_logs
    from windlog.streaming.deliveries import each_once

    def land(fresh: DataFrame, batch_id: int) -> None:
        _land(lake_rows(parse_logs(fresh, dedupe=False)), location, f"batch-{batch_id:010d}")
    return (records.writeStream.queryName("archive").foreachBatch(each_once(received, land)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_lake(spark: SparkSession, location: str) -> DataFrame:
    """The lake read back with the fixed six-field schema."""
    return spark.read.schema(LOG_FIELDS).option("recursiveFileLookup", "true").json(location)


def _columns_ddl() -> str:
    parts = []
    for f in LOG_FIELDS.fields:
        comment = LOG_FIELD_COMMENTS[f.name].replace("'", "\\'")
        parts.append(f"`{f.name}` {f.dataType.simpleString().upper()} COMMENT '{comment}'")
    return ",\n  ".join(parts)


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def register_log_table(spark: SparkSession, location: str, database: str = DATABASE, table: str = TABLE) -> str:
    """Create the database and the external JSON table over ``location`` if they are absent.

    Running it again changes nothing, and a table of that name over another location is never touched: that
    raises an error. The table is external: dropping it
    keeps the files. Files landed later show after ``REFRESH TABLE``.
    """
    current = table_location(spark, database, table)
    if current is not None and urlparse(current).path.rstrip("/") != urlparse(location).path.rstrip("/"):
        raise ValueError(f"{database}.{table} belongs to {current}, not to {location}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT 'Archived service logs'")
    escaped = location.replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS `{database}`.`{table}` (
          {_columns_ddl()}
        ) USING json OPTIONS (recursiveFileLookup 'true')
        COMMENT 'Service log events archived from the log topic'
        LOCATION '{escaped}'""")
    return f"`{database}`.`{table}`"


def refresh(spark: SparkSession, database: str = DATABASE, table: str = TABLE) -> None:
    spark.sql(f"REFRESH TABLE `{database}`.`{table}`")


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Ad-hoc SQL over registered tables."""
    return spark.sql(query)
