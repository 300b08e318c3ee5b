"""All-time statistics over parsed events: totals, per-service and per-level counts,
the error rate with its alarm, and the recent-events feed in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windlog import config
from windlog.functions import metrics, text
from windlog.operators.ingest import one_per_record, parse_logs, parsed_narrow
from windlog.schemas import ARRIVAL_ORDER, LOG_FIELD_NAMES, RECORD_KEY


def narrow_events(records: DataFrame, *columns: str) -> DataFrame:
    """One row per record carrying only the key and ``columns`` of the parsed event.

    Copies are dropped by key before parsing; payloads never cross a shuffle.
    """
    return parsed_narrow(records, *columns)


def total_events(records: DataFrame) -> DataFrame:
    """Number of distinct records, malformed ones included."""
    return one_per_record(records.select(*RECORD_KEY)).agg(F.count(F.lit(1)).alias("total"))


def counts_by(events: DataFrame, column: str) -> DataFrame:
    """Events per exact value of ``column``; NULL is one group."""
    return events.groupBy(column).agg(F.count(F.lit(1)).alias("event_count"))


def rate_columns(total: str = "total", errors: str = "errors") -> list:
    rate = metrics.percent_one_decimal(F.col(errors), F.col(total))
    return [rate.alias("error_rate"), metrics.alarm(rate).alias("alarm")]


def error_rate(events: DataFrame, level: str = config.ERROR_LEVEL) -> DataFrame:
    """One row: total, errors, error_rate (one decimal, half up) and alarm."""
    agg = events.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("level") == F.lit(level)).alias("errors"))
    return agg.select("total", "errors", *rate_columns())


def error_rate_by(events: DataFrame, column: str = "service", level: str = config.ERROR_LEVEL) -> DataFrame:
    agg = events.groupBy(column).agg(F.count(F.lit(1)).alias("total"),
                                     F.count_if(F.col("level") == F.lit(level)).alias("errors"))
    return agg.select(column, "total", "errors", *rate_columns())


def _arrival(desc: bool) -> list:
    return [F.col(c).desc() if desc else F.col(c).asc() for c in ARRIVAL_ORDER]


def arrival_keys(records: DataFrame, n: int, newest: bool = True) -> DataFrame:
    """The ``n`` distinct records first (or last) in arrival order, as (partition, offset, broker_ts).

    Copies of a record share its arrival key, so ``dense_rank() <= n`` keeps
    exactly the first ``n`` distinct records with their copies. Spark plans
    the rank filter as a per-partition group limit before the single-task
    window, so at most ``n`` keys per input partition (and their copies)
    cross the shuffle, never the whole table.
    """
    order = _arrival(desc=newest)
    narrow = records.select(*ARRIVAL_ORDER)
    ranked = narrow.withColumn("_dr", F.dense_rank().over(Window.orderBy(*order))).filter(F.col("_dr") <= n)
    return ranked.select(*ARRIVAL_ORDER).distinct()


def records_by_arrival(records: DataFrame, n: int, newest: bool = True) -> DataFrame:
    """The raw rows (one per record) of the ``n`` records first or last in arrival order.

    The keys are found first, from positions and arrival times alone. Their arrival time then bounds the second scan
    as a literal, so payloads are read only from the row groups that can hold them.
    """
    spark, arrived = records.sparkSession, F.unix_micros("broker_ts").alias("arrived")
    rows = arrival_keys(records, n, newest).select(*RECORD_KEY, arrived).collect()  # at most n
    keys = spark.createDataFrame([(r.partition, r.offset) for r in rows], "partition int, offset long")
    if rows:
        bound = F.timestamp_micros(F.lit((min if newest else max)(r.arrived for r in rows)))
        records = records.filter(F.col("broker_ts") >= bound if newest else F.col("broker_ts") <= bound)
    # The key side holds at most n rows, so broadcasting it is bounded.
    hits = records.join(F.broadcast(keys.select(*RECORD_KEY)), RECORD_KEY, "left_semi")
    return hits


def recent_logs(records: DataFrame, n: int = config.FEED_LENGTH) -> DataFrame:
    """The ``n`` records that arrived last, newest first, with rank 1 for the newest.

    Only those records are parsed.
    """
    parsed = one_per_record(parse_logs(records_by_arrival(records, n), dedupe=False))
    ranked = parsed.withColumn("rank", F.row_number().over(Window.orderBy(*_arrival(desc=True))).cast("int"))
    return ranked.select("rank", "partition", "offset", "broker_ts", *LOG_FIELD_NAMES)


def feed_lines(recent: DataFrame) -> DataFrame:
    """Display lines: time of day, level, service, message, latency with unit, status."""
    return recent.select("rank", text.time_of_day(F.col("timestamp")).alias("time_of_day"), "level", "service",
                         "message", text.with_unit(F.col("response_time_ms")).alias("latency"), "status_code")


def _labelled(c: str):
    return F.coalesce(F.col(c), F.lit(config.NULL_KEY))


def snapshot(pair_counts: DataFrame, recent: DataFrame, level: str = config.ERROR_LEVEL) -> DataFrame:
    """One live-statistics record from counts per (service, level) and the recent feed.

    ``pair_counts`` has service, level, event_count; it holds one row per
    distinct pair, so each part below aggregates a small frame. A NULL
    service or level is keyed '(null)' since map keys cannot be NULL.
    """
    by_service = (pair_counts.groupBy(_labelled("service").alias("service")).agg(F.sum("event_count").alias("n"))
                  .agg(F.map_from_entries(F.collect_list(F.struct("service", "n"))).alias("m")))
    by_level = (pair_counts.groupBy(_labelled("level").alias("level")).agg(F.sum("event_count").alias("n"))
                .agg(F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("m")))
    feed = recent.agg(F.sort_array(F.collect_list(F.struct("rank", F.struct(*LOG_FIELD_NAMES).alias("e"))))
                      .alias("items")).select(F.transform("items", lambda x: x["e"]).alias("feed"))
    totals = pair_counts.agg(F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("total"),
                             F.coalesce(F.sum(F.when(F.col("level") == F.lit(level), F.col("event_count"))),
                                        F.lit(0)).cast("long").alias("errors"))
    empty_map = F.create_map().cast("map<string,bigint>")
    return totals.select(
        "total",
        F.coalesce(by_service.scalar(), empty_map).alias("by_service"),
        F.coalesce(by_level.scalar(), empty_map).alias("by_level"),
        F.coalesce(feed.scalar(), F.array().cast("array<struct<timestamp:string,service:string,level:string,"
                                                 "message:string,response_time_ms:int,status_code:int>>"))
        .alias("recent_logs"),
        *rate_columns())
