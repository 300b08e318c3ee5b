"""The log topic: Kafka at the edges, a landed file topic offline.

Kafka needs the spark-sql-kafka connector on the classpath. The landing topic
keeps the same record shape (partition, offset, broker_ts, key, value) in
Parquet files, which is how records arrive when a connector lands them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog.config import BROKERS_CONF, TOPIC, TOPIC_CONF
from windlog.schemas import RAW_RECORD
from windlog.sources.results import path_exists


def topic_name(spark: SparkSession) -> str:
    """The topic named by the session's settings."""
    return spark.conf.get(TOPIC_CONF, TOPIC)


def broker_list(spark: SparkSession) -> str:
    """The brokers named by the session's settings."""
    brokers = spark.conf.get(BROKERS_CONF, None)
    if not brokers:
        raise ValueError(f"name the brokers in {BROKERS_CONF} or as an argument")
    return brokers


def kafka_source_options(brokers: str, topic: str = TOPIC, starting: str = "latest",
                         min_partitions: int | None = None) -> dict:
    """Options that subscribe to one topic and tolerate lost offsets.

    ``min_partitions`` splits large topic partitions into more Spark tasks, so
    parsing a micro-batch is not limited by the topic's partition count.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": starting,
            "failOnDataLoss": "false"}
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def kafka_sink_options(brokers: str, topic: str = TOPIC) -> dict:
    """Options that publish to one topic and wait for every in-sync replica."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, "kafka.acks": "all"}


def read_kafka_stream(spark: SparkSession, brokers: str | None = None, topic: str | None = None,
                      min_partitions: int | None = None, starting: str = "latest") -> DataFrame:
    """The topic as a stream of raw records: partition, offset, broker_ts, value.

    A new query begins at ``starting``; take "earliest" for a live job that follows a rebuild of its stores.
    """
    opts = kafka_source_options(brokers or broker_list(spark), topic or topic_name(spark), starting, min_partitions)
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select("partition", "offset", F.col("timestamp").alias("broker_ts"), "value")


def read_kafka(spark: SparkSession, brokers: str | None = None, topic: str | None = None) -> DataFrame:
    """The topic's retained records as a batch frame."""
    opts = kafka_source_options(brokers or broker_list(spark), topic or topic_name(spark), "earliest")
    raw = (spark.read.format("kafka").options(**opts)
           .option("endingOffsets", "latest").load())
    return raw.select("partition", "offset", F.col("timestamp").alias("broker_ts"), "value")


def publish_kafka(messages: DataFrame, brokers: str | None = None, topic: str | None = None) -> None:
    """Write ``value`` (and a NULL key) to the topic."""
    out = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    spark = messages.sparkSession
    out.write.format("kafka").options(**kafka_sink_options(brokers or broker_list(spark), topic or topic_name(spark))).save()


def as_unkeyed(messages: DataFrame) -> DataFrame:
    """Messages with a NULL binary key, as an unkeyed producer sends them."""
    return messages.withColumn("key", F.lit(None).cast("binary"))


class LandingTopic:
    """A topic landed as Parquet files under one folder.

    Each publish appends one file set; records carry a partition, an offset
    that rises within it, an arrival time and the binary value.
    """

    def __init__(self, path: str, partitions: int = 12):
        self.path = path.rstrip("/")
        self.partitions = partitions

    def publish(self, messages: DataFrame, extra_columns: list[str] | None = None) -> None:
        """Append messages (a ``value`` column, text or binary) as records.

        Offsets continue after the last stored offset of each partition; within
        one publish they are unique and rise in task order, without numbering
        rows through a single task. The batch is written in one job; a
        partition of the topic is a hash of the message, like a producer
        without a key spreading messages.
        """
        extra = extra_columns or []
        spark = messages.sparkSession
        start = self._next_offsets(spark)
        part = F.pmod(F.xxhash64(F.col("value")), F.lit(self.partitions)).cast("int")
        numbered = messages.select(*extra, F.col("value").cast("binary").alias("value"), part.alias("partition"),
                                   F.monotonically_increasing_id().alias("_n"))
        if start is not None:
            # One row per topic partition, so the broadcast side is bounded by the partition count.
            numbered = numbered.join(F.broadcast(start), "partition", "left")
            offset = F.coalesce(F.col("_start"), F.lit(0)) + F.col("_n")
        else:
            offset = F.col("_n")
        out = numbered.select(F.col("partition").cast("int"), offset.cast("long").alias("offset"),
                              F.current_timestamp().alias("broker_ts"), F.lit(None).cast("binary").alias("key"),
                              "value", *extra)
        out.write.mode("append").parquet(self.path)

    def _next_offsets(self, spark: SparkSession):
        if not path_exists(spark, self.path):
            return None
        stored = spark.read.schema("partition int, offset long").parquet(self.path)
        return stored.groupBy("partition").agg((F.max("offset") + 1).alias("_start"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(RAW_RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.path)
