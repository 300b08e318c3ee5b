"""The live counting job: errors and requests per service in 10-second
event-time windows, late data dropped by a 20-second watermark, every
emitted running total appended with its batch id to a count store.

Two independent queries run from one parsed stream, each with its own
watermark: the error query filters first, so only ERROR records advance its
watermark. ``start_combined`` instead counts both in one query with one
shared watermark, so a late record leaves both counts or neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog import config
from windlog.operators.ingest import parse_logs
from windlog.operators.windows import combined_counts, window_counts
from windlog.sources.results import CountStores, LatestTable
from windlog.streaming import state_partitions
from windlog.streaming.dedupe import drop_redelivered
from windlog.streaming.progress import observe_arrivals

# Batches per store block for the live job. With 1 each trigger writes its own partition and
# reads nothing back; larger blocks mean fewer folders but a trigger rewrites its whole block.
LIVE_BLOCK_SIZE = 1


@dataclass
class LiveSettings:
    window: str = config.WINDOW
    watermark: str = config.WATERMARK_DELAY
    trigger: dict | None = None
    error_index: str = config.ERROR_INDEX
    request_index: str = config.REQUEST_INDEX
    level: str = config.ERROR_LEVEL
    # State partitions of a new query; None keeps the session's shuffle partitions.
    state_partitions: int | None = None
    # Count each (partition, offset) once however often it is delivered. The check shares the
    # query's watermark, so it also drops rows older than the watermark whose window is still
    # open; without it, a re-delivered record counts again.
    drop_redelivered: bool = True

    @classmethod
    def of(cls, spark: SparkSession, **others) -> LiveSettings:
        """Settings with the store names that the session names."""
        names = {"error_index": spark.conf.get(config.ERROR_INDEX_CONF, config.ERROR_INDEX),
                 "request_index": spark.conf.get(config.REQUEST_INDEX_CONF, config.REQUEST_INDEX)}
        return cls(**names | others)

    def trigger_args(self) -> dict:
        return self.trigger or {"processingTime": config.TRIGGER_INTERVAL}


def parsed_stream(records: DataFrame) -> DataFrame:
    """Raw record stream parsed with the fixed six-field schema; nothing is inferred."""
    return parse_logs(records, dedupe=False)


def _counted(parsed: DataFrame, level: str | None, s: LiveSettings) -> DataFrame:
    """Records with an event time (of ``level`` if given), watermarked, one per record."""
    df = parsed.filter(F.col("event_time").isNotNull())
    if level is not None:
        df = df.filter(F.col("level") == F.lit(level))
    df = observe_arrivals(df).withWatermark("event_time", s.watermark)
    return drop_redelivered(df) if s.drop_redelivered else df


def error_counts_stream(parsed: DataFrame, s: LiveSettings | None = None) -> DataFrame:
    s = s or LiveSettings()
    return window_counts(_counted(parsed, s.level, s), count_col="error_count", window=s.window, watermark=None)


def request_counts_stream(parsed: DataFrame, s: LiveSettings | None = None) -> DataFrame:
    s = s or LiveSettings()
    return window_counts(_counted(parsed, None, s), count_col="request_count", window=s.window, watermark=None)


def combined_counts_stream(parsed: DataFrame, s: LiveSettings | None = None) -> DataFrame:
    s = s or LiveSettings()
    return combined_counts(_counted(parsed, None, s), level=s.level, window=s.window, watermark=None)


def store_sink(stores: CountStores, index_name: str):
    """``foreachBatch`` callback appending a micro-batch's running totals under its batch id.

    The batch is persisted so checking for emptiness and writing evaluate it
    once; an empty batch writes nothing, and a retried batch id replaces its
    own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                stores.write_batch(stores.with_rebuilt(batch, index_name), batch_id, index_name)
        finally:
            batch.unpersist()
    return write


def _start(counts: DataFrame, stores: CountStores, index_name: str, query_name: str, s: LiveSettings):
    with state_partitions(counts.sparkSession, s.state_partitions):
        return (counts.writeStream.outputMode("update").queryName(query_name)
            .foreachBatch(store_sink(stores, index_name))
            .option("checkpointLocation", stores.checkpoint_dir(query_name))
            .trigger(**s.trigger_args()).start())


def after_rebuild(records: DataFrame, stores: CountStores) -> DataFrame:
    """The records that a rebuild of the stores has not counted yet; all of them if there was none."""
    reached = stores.rebuilt_offsets()
    if reached is None:
        return records
    # One row per topic partition, so the broadcast side is bounded by the partition count.
    reached = F.broadcast(reached.select(F.col("partition").alias("_partition"), F.col("offset").alias("_reached")))
    return (records.join(reached, F.col("partition") == F.col("_partition"), "left")
            .filter(F.col("_reached").isNull() | (F.col("offset") > F.col("_reached"))).select(*records.columns))


def start_live_job(records: DataFrame, stores: CountStores, s: LiveSettings | None = None) -> list:
    """Start the error and request queries on one parsed stream; returns both queries.

    After a rebuild, the topic must be read from its beginning: records already counted are skipped by offset.
    Wait with ``spark.streams.awaitAnyTermination()``: the job ends when either ends.
    """
    s = s or LiveSettings.of(records.sparkSession)
    parsed = parsed_stream(after_rebuild(records, stores))
    errors = _start(error_counts_stream(parsed, s), stores, s.error_index, "error_counts", s)
    requests = _start(request_counts_stream(parsed, s), stores, s.request_index, "request_counts", s)
    return [errors, requests]


def start_request_counts(records: DataFrame, stores: CountStores, s: LiveSettings | None = None):
    """Start the request query alone."""
    s = s or LiveSettings.of(records.sparkSession)
    return _start(request_counts_stream(parsed_stream(after_rebuild(records, stores)), s), stores, s.request_index, "request_counts", s)


def start_combined(records: DataFrame, stores: CountStores, index_name: str = "combined-counts",
                   s: LiveSettings | None = None):
    """One stateful query with one watermark counting requests and errors together."""
    s = s or LiveSettings()
    counts = combined_counts_stream(parsed_stream(records), s)
    return _start(counts, stores, index_name, "combined_counts", s)


def start_latest_counts(revisions: DataFrame, table: LatestTable, checkpoint: str, trigger: dict | None = None):
    """Merge each micro-batch of stored revisions into the keyed table of current counts."""
    return (revisions.writeStream.queryName("latest_counts").foreachBatch(lambda batch, _: table.merge(batch))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": config.TRIGGER_INTERVAL})).start())


def await_live_job(spark: SparkSession, queries: list, timeout_s: float | None = None) -> None:
    """Block until one of the job's queries ends, then stop the others: the job ends as a whole.

    A query that failed re-raises its error here.
    """
    if timeout_s is None:
        spark.streams.awaitAnyTermination()
    else:
        spark.streams.awaitAnyTermination(timeout_s)
    ended = [q for q in queries if not q.isActive]
    for q in queries:
        if q.isActive:
            q.stop()
    spark.streams.resetTerminated()
    for q in ended:
        if q.exception() is not None:
            raise q.exception()


def run_until_caught_up(spark: SparkSession, queries: list) -> None:
    """Wait for queries started with an ``availableNow`` trigger; raise if one failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def current_counts(revisions: DataFrame, count_cols: list[str]) -> DataFrame:
    """Latest emitted running totals per (window, service) from stored revisions."""
    aggs = [F.max_by(c, "batch_id").alias(c) for c in count_cols]
    return revisions.groupBy("window_start", "service").agg(F.max_by("window_end", "batch_id").alias("window_end"),
                                                            *aggs)
