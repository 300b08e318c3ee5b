"""Corrected counts after an outage of the live job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlog import config
from windlog.functions.time import bucket_start
from windlog.operators.ingest import parsed_narrow
from windlog.operators.joins import broadcast_if_small
from windlog.operators.revisions import latest_revisions
from windlog.session import new_run_dir
from windlog.sources.results import CountStores
from windlog.sources.tables import stored

#: Most touched windows that are broadcast; more are joined by shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000
#: Batch ids of corrections begin here, where a live job's ids never come.
CORRECTIONS = 10**12
KEY = ["window_start", "service"]


def touched_counts(records: DataFrame, start: dt.datetime, end: dt.datetime, *, level: str = config.ERROR_LEVEL,
                   width_s: int = config.WINDOW_SECONDS) -> DataFrame:
    """Complete request and error counts of the windows that records from ``start`` until before ``end`` fall in.

    Returns window_start, service, requests, errors, and whether the outage brought the window requests or errors.
    The outage's records are found first, by arrival time, which the scan can skip by; then only records of their
    windows are counted.
    """
    window = bucket_start(F.col("event_time"), width_s).alias("window_start")
    during = records.filter((F.col("broker_ts") >= F.lit(start)) & (F.col("broker_ts") < F.lit(end)))
    is_error = F.col("level") == F.lit(level)
    touched = parsed_narrow(during, "event_time", "service", "level").filter(F.col("event_time").isNotNull()).groupBy(
        window, F.col("service")).agg(F.coalesce(F.bool_or(is_error), F.lit(False)).alias("errors_touched"))
    touched = broadcast_if_small(touched.withColumnsRenamed({"window_start": "_start", "service": "_service"}), MAX_BROADCAST_WINDOWS)
    events = parsed_narrow(records, "event_time", "service", "level").filter(F.col("event_time").isNotNull()).select(window, "service", "level")
    same = (F.col("window_start") == F.col("_start")) & F.col("service").eqNullSafe(F.col("_service"))
    return events.join(touched, same).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"), F.bool_or("errors_touched").alias("errors_touched"))


def corrections(counts: DataFrame, revisions: DataFrame, count_col: str) -> DataFrame:
    """Counts that differ from the newest stored revision of their window, or have none: KEY, count, stored_count."""
    newest = latest_revisions(revisions, count_col, key=KEY).select(
        F.col("window_start").alias("_start"), F.col("service").alias("_service"), F.col(count_col).alias("stored_count"))
    same = (F.col("window_start") == F.col("_start")) & F.col("service").eqNullSafe(F.col("_service"))
    return counts.join(newest, same, "left").filter(~F.col("count").eqNullSafe(F.col("stored_count"))).select(*KEY, "count", "stored_count")


def backfill(counts: DataFrame, stores: CountStores, index_name: str, count_col: str, width_s: int = config.WINDOW_SECONDS) -> DataFrame:
    """Append corrections of one store as its newest revisions; returns those appended, with their batch id.

    All corrections of a run are one batch, the first of a block of its own, so no stored row is written again. A run
    that fails has stored nothing and one that is repeated finds nothing left to correct.
    """
    rows = stores.read(count_col, index_name=index_name)
    highest = rows.agg(F.max("batch_id")).first()[0]
    last = CORRECTIONS - 1 if highest is None else max(CORRECTIONS - 1, highest)
    batch_id = (last // stores.block_size + 1) * stores.block_size
    end = F.timestamp_micros(F.unix_micros("window_start") + width_s * 1_000_000)
    # Written out before the store changes, since they are what differs from it.
    found = stored(corrections(counts, rows, count_col).withColumn("window_end", end), new_run_dir(stores.spark, "corrections"))
    if not found.isEmpty():
        stores.write_batch(found.select("window_start", "window_end", "service", F.col("count").alias(count_col)), batch_id, index_name)
    return found.withColumn("batch_id", F.lit(batch_id).cast("long"))
