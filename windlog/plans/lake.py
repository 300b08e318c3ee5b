"""Lake jobs: backfill the archive from the topic, register it, query it, republish events."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog.functions.json import to_log_json
from windlog.operators.ingest import distinct_records, parse_logs
from windlog.plans.sql import with_parsed
from windlog.schemas import LOG_FIELD_NAMES
from windlog.session import new_run_dir, prepare, shared_dir
from windlog.sources import lake, tables, topic
from windlog.streaming.snapshots import SnapshotStore


def archive_place(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Where a landed topic is archived and the name of the table over it, the same in every run."""
    topic_id = f"{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"
    return f"{shared_dir(spark)}/lake/{topic_id}", f"{lake.TABLE}_{topic_id}"


def backfill_lake(spark: SparkSession, tables_dir: str, archive: str) -> None:
    """Archive the records of the landed topic that aren't in the archive yet, late ones too."""
    lake.archive_new(tables.log_records(spark, tables_dir), f"{archive}/service_logs", SnapshotStore(spark, f"{archive}/offsets"))


def _registered(spark: SparkSession, tables_dir: str) -> str:
    archive, table = archive_place(spark, tables_dir)
    backfill_lake(spark, tables_dir, archive)
    name = lake.register_log_table(spark, f"{archive}/service_logs", table=table)
    lake.refresh(spark, table=table)
    return name


def register_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive what is new on the topic, create the external table over the archive if it is absent, and scan it."""
    spark = prepare(spark)
    return spark.table(_registered(spark, tables_dir)).select(*LOG_FIELD_NAMES)


def log_table_sql(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Ad-hoc SQL over the lake table; by default events and errors per service and level.

    ``{table}`` in the query stands for the table's name. The topic is archived only if there is no table yet.
    """
    spark = prepare(spark)
    name = f"`{lake.DATABASE}`.`{archive_place(spark, tables_dir)[1]}`"
    if not spark.catalog.tableExists(name):
        _registered(spark, tables_dir)
    query = query or """
        SELECT service, level, count(*) AS events,
               count_if(level = 'ERROR') AS errors,
               avg(response_time_ms) AS avg_response_ms
        FROM {table} GROUP BY service, level"""
    return lake.run_sql(spark, query.replace("{table}", name))


def publish_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish every record with an event time as an unkeyed JSON message.

    The value holds the non-NULL fields in schema order. Messages go to a landing
    topic, with the name from the session's settings, in a fresh run folder and are read back from it.
    """
    spark = prepare(spark)
    records = distinct_records(tables.log_records(spark, tables_dir))
    events = parse_logs(records, dedupe=False).filter(F.col("event_time").isNotNull())
    messages = events.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                             to_log_json().alias("value"))
    landing = topic.LandingTopic(f"{new_run_dir(spark, 'publish')}/{topic.topic_name(spark)}")
    landing.publish(messages, extra_columns=["source_partition", "source_offset"])
    return landing.read(spark).select(F.col("source_partition").alias("partition"),
                                      F.col("source_offset").alias("offset"), "key",
                                      F.col("value").cast("string").alias("value"))


REGISTER_LOG_TABLE_SQL = with_parsed("""
SELECT "timestamp", service, level, message, response_time_ms, status_code FROM parsed
""")

# The archive read back holds exactly the rows of the registered table.
ARCHIVE_LOGS_SQL = REGISTER_LOG_TABLE_SQL
