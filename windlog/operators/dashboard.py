"""The graded chart dataset: stored 10-second counts re-bucketed per service.

The chart reads stored counts, not raw logs: a time range on window_start,
the known services, coarser epoch-aligned buckets, a sum per (bucket,
service), and a grade. Buckets with nothing in them are absent unless gaps
are filled explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlog import config
from windlog.functions.metrics import severity
from windlog.functions.time import auto_width, bucket_start
from windlog.operators.joins import broadcast_if_small

# Largest service list broadcast to filter stored counts; a longer one is joined by shuffle.
MAX_BROADCAST_SERVICES = 100_000


def as_timestamp(t) -> dt.datetime:
    """A range bound given as ISO text or datetime, as an aware UTC datetime."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def filter_time_range(docs: DataFrame, lo, hi, extra: Column | None = None) -> DataFrame:
    """Rows with lo <= window_start <= hi, plus an optional extra predicate.

    Literal bounds reach the Parquet scan as pushed filters.
    """
    pred = (F.col("window_start") >= F.lit(as_timestamp(lo))) & (F.col("window_start") <= F.lit(as_timestamp(hi)))
    if extra is not None:
        pred = pred & extra
    return docs.filter(pred)


def known_services(catalog: DataFrame) -> DataFrame:
    """Distinct service names of the scenario catalog."""
    return catalog.select("service").distinct()


def filter_services(docs: DataFrame, services: DataFrame) -> DataFrame:
    """Rows whose service equals a listed service exactly; NULL and others are dropped."""
    return docs.join(broadcast_if_small(services, MAX_BROADCAST_SERVICES), "service", "left_semi")


def choose_width(lo, hi, widths=config.AUTO_WIDTHS_S, max_buckets: int = config.MAX_BUCKETS) -> int:
    """Smallest width with (hi - lo) / width <= max_buckets, else the largest width."""
    span = (as_timestamp(hi) - as_timestamp(lo)).total_seconds()
    for w in widths:
        if span / w <= max_buckets:
            return w
    return widths[-1]


def rebucket(counts: DataFrame, count_col: str, width_s, out_col: str,
             by_service: bool = True) -> DataFrame:
    """Sum ``count_col`` per (bucket of ``width_s`` seconds, service); key is the bucket start."""
    keys = [bucket_start(F.col("window_start"), width_s).alias("key")] + (["service"] if by_service else [])
    return counts.groupBy(*keys).agg(F.sum(count_col).cast("long").alias(out_col))


def grade(df: DataFrame, col: str) -> DataFrame:
    """Adds ``status``: critical above 30, warning above 10, else normal."""
    return df.withColumn("status", severity(F.col(col)))


def fill_gaps(sparse: DataFrame, services: DataFrame, lo, hi, width_s: int, value_col: str) -> DataFrame:
    """Every bucket from the one holding ``lo`` to the one holding ``hi`` for every service.

    The spine has (buckets x services) rows, buckets being at most the range
    over the width; empty cells get 0.
    """
    lo_b = _bucket_of(lo, width_s)
    hi_b = _bucket_of(hi, width_s)
    spine = services.select("service", F.explode(F.sequence(
        F.lit(lo_b), F.lit(hi_b), F.expr(f"INTERVAL {int(width_s)} SECONDS"))).alias("key"))
    filled = spine.join(sparse, ["key", "service"], "left")
    return filled.select("key", "service", F.coalesce(F.col(value_col), F.lit(0)).cast("long").alias(value_col))


def _bucket_of(t, width_s: int) -> dt.datetime:
    ts = as_timestamp(t)
    secs = int(ts.timestamp())
    return dt.datetime.fromtimestamp(secs - secs % width_s, tz=dt.timezone.utc)


def auto_histogram(counts: DataFrame, count_col: str, widths=config.AUTO_WIDTHS_S,
                   max_buckets: int = config.MAX_BUCKETS) -> DataFrame:
    """Re-bucket with the width chosen from the data's own window_start range.

    The width is a scalar subquery over min and max, so the data is not
    collected to choose it.
    """
    width = counts.agg(auto_width(F.min("window_start"), F.max("window_start"), widths, max_buckets)).scalar()
    return (counts.groupBy(bucket_start(F.col("window_start"), width).alias("bucket_start"))
            .agg(F.sum(count_col).cast("long").alias("errors"))
            .select("bucket_start", width.alias("width_s"), "errors"))


def nested_by_service(counts: DataFrame, count_col: str, width_s: int) -> DataFrame:
    """Per bucket, the list of (service, total_errors) sorted by service; NULL services left out.

    A bucket's list has one entry per distinct service in it.
    """
    per = (counts.filter(F.col("service").isNotNull())
           .groupBy(bucket_start(F.col("window_start"), width_s).alias("bucket_start"), "service")
           .agg(F.sum(count_col).cast("long").alias("total_errors")))
    return per.groupBy("bucket_start").agg(
        F.sort_array(F.collect_list(F.struct("service", "total_errors"))).alias("by_service"))


def flatten_buckets(tree: DataFrame) -> DataFrame:
    """One row per entry of each bucket's list; an empty or NULL list gives no row."""
    return tree.select(F.col("bucket_start").alias("key"), F.explode("by_service").alias("e")).select(
        "key", F.col("e.service").alias("service"), F.col("e.total_errors").alias("errors"))


def top_services(docs: DataFrame, count_col: str, width_s: int, n: int = config.TOP_SERVICES) -> DataFrame:
    """Per bucket, the ``n`` services with the most stored documents.

    Ties go to the smaller service name. Ranking runs per bucket over one row
    per service, after a partial-aggregated count.
    """
    per = (docs.filter(F.col("service").isNotNull())
           .groupBy(bucket_start(F.col("window_start"), width_s).alias("bucket_start"), "service")
           .agg(F.count(F.lit(1)).alias("doc_count"), F.sum(count_col).cast("long").alias("errors")))
    w = Window.partitionBy("bucket_start").orderBy(F.desc("doc_count"), F.asc("service"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("bucket_start", "rank", "service", "doc_count", "errors")


def newest_rows(docs: DataFrame, n: int = config.LATEST_LENGTH) -> DataFrame:
    """The first ``n`` rows by window_start desc, service asc (NULL first), batch_id desc."""
    order = [F.col("window_start").desc(), F.col("service").asc_nulls_first(), F.col("batch_id").desc()]
    top = docs.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
