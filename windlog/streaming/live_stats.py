"""Live statistics kept current as records arrive: counts per (service, level),
the all-time error rate with its alarm, and the 50-event recent feed.

Counts never expire and event time plays no part, so late records count, each once however often it is delivered.
Each trigger stores a snapshot under its batch id; a replayed batch id
rewrites the same snapshot and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windlog import config
from windlog.operators import stats
from windlog.operators.ingest import parse_logs
from windlog.schemas import ARRIVAL_ORDER, LOG_FIELD_NAMES
from windlog.streaming.deliveries import each_once
from windlog.streaming.snapshots import SnapshotStore


def _offsets(store: SnapshotStore) -> SnapshotStore:
    """Where a statistic notes which records it has counted."""
    return SnapshotStore(store.spark, store.path + "-offsets")


def _start(records: DataFrame, name: str, handle, checkpoint: str, trigger: dict | None):
    return (records.writeStream.queryName(name).foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": config.TRIGGER_INTERVAL})).start())


def _added(store: SnapshotStore, counts: DataFrame, batch_id: int, *keys: str) -> DataFrame:
    """The counts of a batch added to those of all batches before it."""
    before, columns = store.before(batch_id), [c for c in counts.columns if c not in keys]
    both = counts if before is None else before.select(*counts.columns).unionByName(counts)
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def start_running_stats(records: DataFrame, store: SnapshotStore, checkpoint: str, trigger: dict | None = None):
    """Publish the complete (service, level) counts at every trigger."""
    def count(fresh: DataFrame, batch_id: int) -> None:
        pairs = parse_logs(fresh, dedupe=False).groupBy("service", "level").agg(F.count(F.lit(1)).alias("event_count"))
        store.write(_added(store, pairs, batch_id, "service", "level").coalesce(1), batch_id)
    return _start(records, "running_stats", each_once(_offsets(store), count), checkpoint, trigger)


def start_error_rate_alarm(records: DataFrame, store: SnapshotStore, checkpoint: str, trigger: dict | None = None,
                           level: str = config.ERROR_LEVEL):
    """Publish total, errors, rounded error rate and alarm at every trigger."""
    def count(fresh: DataFrame, batch_id: int) -> None:
        totals = parse_logs(fresh, dedupe=False).agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("level") == F.lit(level)).alias("errors"))
        store.write(_added(store, totals, batch_id).select("total", "errors", *stats.rate_columns()), batch_id)
    return _start(records, "error_rate_alarm", each_once(_offsets(store), count), checkpoint, trigger)


def feed_update(previous: DataFrame | None, batch: DataFrame, n: int = config.FEED_LENGTH) -> DataFrame:
    """The newest ``n`` records among the previous feed and a micro-batch of raw records.

    The batch's own newest ``n`` records are found on their arrival keys
    first, so at most 2n records are parsed and ranked.
    """
    top = stats.records_by_arrival(batch, n, newest=True)
    fresh = parse_logs(top, dedupe=False).select("partition", "offset", "broker_ts", *LOG_FIELD_NAMES).distinct()
    pool = fresh if previous is None else previous.select(*fresh.columns).unionByName(fresh).distinct()
    ranked = pool.orderBy(*[F.col(c).desc() for c in ARRIVAL_ORDER]).limit(n)
    w = Window.orderBy(*[F.col(c).desc() for c in ARRIVAL_ORDER])
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "partition", "offset", "broker_ts", *LOG_FIELD_NAMES)


def start_recent_feed(records: DataFrame, store: SnapshotStore, checkpoint: str, n: int = config.FEED_LENGTH,
                      trigger: dict | None = None):
    """Keep the recent feed: each batch merges into the last stored feed and stores the result.

    The stored feed of a batch depends only on the batches before it, so a
    replayed batch id rewrites the same feed.
    """
    def write(batch: DataFrame, bid: int) -> None:
        previous = store.before(bid)
        # The batch is read twice (its keys, then its newest records); keep it for the write.
        batch = batch.persist()
        try:
            store.write(feed_update(previous, batch, n), bid)
        finally:
            batch.unpersist()
    return _start(records, "recent_feed", write, checkpoint, trigger)
