"""Jobs over the stored count series: collapse revisions, sink and read back
micro-batches, keyed upserts, prefix unions, reconciliation, rebuild and reset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog import config
from windlog.operators import revisions as R
from windlog.operators import backfill, windows
from windlog.plans.sql import utc_wall, with_parsed
from windlog.schemas import ERROR_COUNT_DOC
from windlog.session import new_run_dir, prepare
from windlog.sources import tables
from windlog.sources.daystore import DayStore, STORE
from windlog.sources.results import CountStores, LatestTable, path_exists

SERIES = (("errors", "error_count_docs", "error_count"), ("requests", "request_count_docs", "request_count"))


def _all_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored series as one frame: series, index_name, window bounds, service, count, batch_id."""
    parts = []
    for series, table, count_col in SERIES:
        docs = tables.read_table(spark, tables_dir, table)
        parts.append(docs.select(F.lit(series).alias("series"), "index_name", "window_start", "window_end",
                                 "service", F.col(count_col).alias("count"), "batch_id"))
    return parts[0].unionByName(parts[1])


def latest_counts(revisions: DataFrame) -> DataFrame:
    """Current count per (series, index_name, window_start, service)."""
    out = R.latest_revisions(revisions, "count", key=LatestTable.KEY)
    return out.select("series", "index_name", "window_start", "window_end", "service", "count", "batch_id")


def stream_latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored revisions of both series collapsed to the current count per key."""
    return latest_counts(_all_revisions(prepare(spark), tables_dir))


def upsert_latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge stored revisions into a keyed current-count table, batch group by batch group.

    The revisions are merged in two batch-id ranges, then the first range is
    merged again to show that a replayed or late batch changes nothing; the
    table is read back.
    """
    spark = prepare(spark)
    revisions = _all_revisions(spark, tables_dir)
    table = LatestTable(spark, new_run_dir(spark, "latest") + "/latest_counts")
    # Any cut splits the batches in two; an approximate median is enough and stays cheap.
    median = revisions.approxQuantile("batch_id", [0.5], 0.01)
    cut = median[0] if median else 0
    early = revisions.filter(F.col("batch_id") <= F.lit(cut))
    late = revisions.filter(F.col("batch_id") > F.lit(cut))
    table.merge(early)
    table.merge(late)
    table.merge(early)
    return table.read()


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both series in day files, closed days compacted: every row that the stores then hold."""
    spark = prepare(spark)
    store = DayStore(spark, new_run_dir(spark, "compaction") + "/counts")
    store.append(_all_revisions(spark, tables_dir))
    store.compact()
    rows = store.read()
    # One row per store.
    return rows.join(store.newest(), STORE).select(
        "series", "index_name", "batch_id", "window_start", "window_end", "service", "count",
        store.closed(F.to_date("window_start")).alias("closed"))


def result_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the error-count micro-batches, retry the last one, and read the store back.

    Every (index_name, batch_id) of the input is one batch. Retrying a batch
    replaces its rows, so the stored content has each row once.
    """
    spark = prepare(spark)
    docs = tables.error_count_docs(spark, tables_dir)
    stores = CountStores(spark, new_run_dir(spark, "sink") + "/stores")
    stores.write_batches(docs)
    last = docs.agg(F.max("batch_id")).first()[0]
    if last is not None:
        stores.write_batches(docs.filter(F.col("batch_id") == F.lit(last)))
    return stores.read("error_count")


def result_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored error series read back with fixed types, every stored row kept; a store not yet written has none."""
    spark = prepare(spark)
    if not path_exists(spark, tables.table_path(tables_dir, "error_count_docs")):
        return spark.createDataFrame([], ERROR_COUNT_DOC)
    return tables.error_count_docs(spark, tables_dir)


def union_results(spark: SparkSession, tables_dir: str, prefix: str = config.ERROR_INDEX) -> DataFrame:
    """Every store whose name starts with ``prefix``, as one series with duplicates kept."""
    return R.stores_with_prefix(tables.error_count_docs(prepare(spark), tables_dir), prefix)


def count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (window, service): recount from raw logs, stored latest count, revisions and their sum."""
    spark = prepare(spark)
    recount = windows.batch_window_counts(tables.log_records(spark, tables_dir), count_col="batch_count",
                                          level=config.ERROR_LEVEL).select("window_start", "service",
                                                                           "batch_count")
    stored = R.revision_summary(R.store_rows(tables.error_count_docs(spark, tables_dir), config.ERROR_INDEX),
                                "error_count", key=["window_start", "service"])
    cond = (recount["window_start"] == stored["window_start"]) & recount["service"].eqNullSafe(stored["service"])
    joined = recount.join(stored, cond, "full_outer")
    return joined.select(
        F.coalesce(recount["window_start"], stored["window_start"]).alias("window_start"),
        F.when(recount["window_start"].isNotNull(), recount["service"]).otherwise(stored["service"]).alias("service"),
        F.coalesce(F.col("batch_count"), F.lit(0)).cast("long").alias("batch_count"),
        F.coalesce(F.col("latest_count"), F.lit(0)).cast("long").alias("latest_count"),
        F.coalesce(F.col("revisions"), F.lit(0)).cast("long").alias("revisions"),
        F.coalesce(F.col("revision_sum"), F.lit(0)).cast("long").alias("revision_sum"))


def rebuild_counts(records: DataFrame) -> DataFrame:
    """Both series recounted from the complete raw history, one row per (series, window, service).

    One aggregate computes both counts, and each of its rows becomes one row per
    series; the error series keeps windows that have at least one error.
    """
    series = F.array(*[F.struct(F.lit(name).alias("series"), F.col(count).alias("count"))
                       for name, count in (("requests", "request_count"), ("errors", "error_count"))])
    both = windows.batch_combined_counts(records).withColumn("of", F.explode(series))
    return both.filter(F.col("of.count") > 0).select("of.series", "window_start", "window_end", "service", "of.count")


def rebuild_stores(records: DataFrame, stores: CountStores) -> None:
    """Empty both stores and their checkpoints, then store the recount of ``records``.

    The live job goes on after the last offset of ``records`` and adds to windows that were open there.
    """
    stores.reset()
    errors = F.col("series") == "errors"
    stores.write_rebuilt(
        rebuild_counts(records).select(
            F.when(errors, F.lit(config.ERROR_INDEX)).otherwise(F.lit(config.REQUEST_INDEX)).alias("index_name"),
            "window_start", "window_end", "service",
            F.when(errors, F.col("count")).alias("error_count"), F.when(~errors, F.col("count")).alias("request_count")),
        records.groupBy("partition").agg(F.max("offset").alias("offset")))


def rebuild_count_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset both stores and their checkpoints, then write the recount once, as the batch before the live ones.

    The stores live in a fresh run folder; the result is read back from them.
    """
    spark = prepare(spark)
    stores = CountStores(spark, new_run_dir(spark, "rebuild") + "/stores")
    rebuild_stores(tables.log_records(spark, tables_dir), stores)
    back = stores.read(["error_count", "request_count"])
    series = F.when(F.col("index_name") == config.ERROR_INDEX, F.lit("errors")).otherwise(F.lit("requests"))
    return back.select(series.alias("series"), "window_start", "window_end", "service",
                       F.coalesce("error_count", "request_count").alias("count"))


def backfill_counts(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2026, 3, 3, 14, tzinfo=dt.timezone.utc),
                    end: dt.datetime = dt.datetime(2026, 3, 3, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Recount the windows that records arriving from ``start`` until before ``end`` fall in, after an outage of the live job.

    Both stored series are copied to a fresh store, the corrections are appended there as new revisions, and these are returned.
    """
    spark = prepare(spark)
    stores = CountStores(spark, new_run_dir(spark, "backfill") + "/stores")
    stores.write_batches(tables.error_count_docs(spark, tables_dir).unionByName(tables.request_count_docs(spark, tables_dir), allowMissingColumns=True))
    return correct_stores(tables.log_records(spark, tables_dir), stores, start, end)


def correct_stores(records: DataFrame, stores: CountStores, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Append to both stores the counts that an outage left wrong; returns the appended revisions."""
    counts = tables.stored(backfill.touched_counts(records, start, end), new_run_dir(stores.spark, "touched"))
    errors = counts.filter("errors_touched").withColumnRenamed("errors", "count")
    appended = [backfill.backfill(series_counts, stores, index_name, count_col).withColumn("series", F.lit(series))
                for series, index_name, count_col, series_counts in (
                    ("errors", config.ERROR_INDEX, "error_count", errors),
                    ("requests", config.REQUEST_INDEX, "request_count", counts.withColumnRenamed("requests", "count")))]
    return appended[0].unionByName(appended[1]).select("series", "window_start", "window_end", "service", "count", "stored_count", "batch_id")


def reset_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both series, reset on request, and report each store's rows before and after.

    The reset starts a new generation; the old one is kept on disk but no
    longer read. A reset of a root with no store does nothing.
    """
    spark = prepare(spark)
    stores = CountStores(spark, new_run_dir(spark, "reset") + "/stores")
    untouched = stores.reset()
    docs = _all_revisions(spark, tables_dir)
    stores.write_batches(docs.select("index_name", "batch_id", "window_start", "window_end", "service",
                                     F.col("count").alias("error_count")))
    before = stores.read("error_count").groupBy("index_name").agg(F.count(F.lit(1)).alias("rows_before"))
    before = before.cache()
    before.count()
    generation = stores.reset()
    after = stores.read("error_count").groupBy("index_name").agg(F.count(F.lit(1)).alias("rows_after"))
    return (before.join(after, "index_name", "left")
            .select("index_name", F.lit(untouched).alias("generation_before"),
                    F.lit(generation).alias("generation"), "rows_before",
                    F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after")))


_LATEST_BOTH = """
WITH rev AS (
  SELECT 'errors' AS series, index_name, window_start, window_end, service, error_count AS count, batch_id
  FROM error_count_docs
  UNION ALL
  SELECT 'requests', index_name, window_start, window_end, service, request_count, batch_id
  FROM request_count_docs)
SELECT series, index_name, window_start, max_by(window_end, batch_id) AS window_end, service,
       max_by(count, batch_id) AS count, max(batch_id) AS batch_id
FROM rev GROUP BY series, index_name, window_start, service
"""

STREAM_LATEST_COUNTS_SQL = _LATEST_BOTH
UPSERT_LATEST_COUNTS_SQL = _LATEST_BOTH

RESULT_SINK_SQL = "SELECT DISTINCT * FROM error_count_docs"
RESULT_SCAN_SQL = "SELECT * FROM error_count_docs"
UNION_RESULTS_SQL = "SELECT * FROM error_count_docs WHERE starts_with(index_name, 'error-counts')"

COUNT_RECONCILIATION_SQL = with_parsed("""
, recount AS (
  SELECT to_timestamp(floor(epoch(event_time) / 10) * 10) AS window_start, service, count(*)::BIGINT AS batch_count
  FROM parsed WHERE event_time IS NOT NULL AND level = 'ERROR' GROUP BY 1, 2),
stored AS (
  SELECT window_start, service, max_by(error_count, batch_id) AS latest_count, count(*)::BIGINT AS revisions,
         sum(error_count)::BIGINT AS revision_sum
  FROM error_count_docs WHERE index_name = 'error-counts' GROUP BY 1, 2)
SELECT coalesce(r.window_start, s.window_start) AS window_start,
       CASE WHEN r.window_start IS NOT NULL THEN r.service ELSE s.service END AS service,
       coalesce(r.batch_count, 0)::BIGINT AS batch_count, coalesce(s.latest_count, 0)::BIGINT AS latest_count,
       coalesce(s.revisions, 0)::BIGINT AS revisions, coalesce(s.revision_sum, 0)::BIGINT AS revision_sum
FROM recount r FULL OUTER JOIN stored s
  ON r.window_start = s.window_start AND r.service IS NOT DISTINCT FROM s.service
""")

REBUILD_COUNT_STORES_SQL = with_parsed("""
SELECT 'requests' AS series, to_timestamp(floor(epoch(event_time) / 10) * 10) AS window_start,
       to_timestamp(floor(epoch(event_time) / 10) * 10) + INTERVAL 10 SECOND AS window_end,
       service, count(*)::BIGINT AS count
FROM parsed WHERE event_time IS NOT NULL GROUP BY 2, 3, 4
UNION ALL
SELECT 'errors', to_timestamp(floor(epoch(event_time) / 10) * 10),
       to_timestamp(floor(epoch(event_time) / 10) * 10) + INTERVAL 10 SECOND, service, count(*)::BIGINT
FROM parsed WHERE event_time IS NOT NULL AND level = 'ERROR' GROUP BY 2, 3, 4
""")


# Timestamps as UTC wall-clock values, the form Spark returns them in.
STREAM_LATEST_COUNTS_SQL = utc_wall(STREAM_LATEST_COUNTS_SQL, 'window_start', 'window_end')
UPSERT_LATEST_COUNTS_SQL = utc_wall(UPSERT_LATEST_COUNTS_SQL, 'window_start', 'window_end')
RESULT_SINK_SQL = utc_wall(RESULT_SINK_SQL, 'window_start', 'window_end')
RESULT_SCAN_SQL = utc_wall(RESULT_SCAN_SQL, 'window_start', 'window_end')
UNION_RESULTS_SQL = utc_wall(UNION_RESULTS_SQL, 'window_start', 'window_end')
COUNT_RECONCILIATION_SQL = utc_wall(COUNT_RECONCILIATION_SQL, 'window_start')
REBUILD_COUNT_STORES_SQL = utc_wall(REBUILD_COUNT_STORES_SQL, 'window_start', 'window_end')


STORE_COMPACTION_SQL = utc_wall("""
WITH r AS (
  SELECT 'errors' AS series, index_name, batch_id, window_start, window_end, service, error_count AS "count" FROM error_count_docs
  UNION ALL SELECT 'requests', index_name, batch_id, window_start, window_end, service, request_count FROM request_count_docs
), c AS (
  SELECT *, max(window_start) OVER (PARTITION BY series, index_name)
            >= date_trunc('day', window_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' + INTERVAL '1 day 20 seconds' AS closed FROM r
)
SELECT * FROM c WHERE NOT closed
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM c WHERE closed)
QUALIFY row_number() OVER (PARTITION BY series, index_name, window_start, service ORDER BY batch_id DESC) = 1
""", "window_start", "window_end")

BACKFILL_COUNTS_SQL = utc_wall(with_parsed("""
, e AS (
  SELECT 'requests' AS series, *, to_timestamp(floor(epoch(event_time) / 10) * 10) AS w FROM parsed WHERE event_time IS NOT NULL
  UNION ALL
  SELECT 'errors', *, to_timestamp(floor(epoch(event_time) / 10) * 10) FROM parsed WHERE event_time IS NOT NULL AND level = 'ERROR'
), c AS (
  SELECT series, w, service, count(*)::BIGINT AS "count" FROM e GROUP BY 1, 2, 3
  HAVING bool_or(broker_ts >= TIMESTAMPTZ '2026-03-03 14:00:00+00' AND broker_ts < TIMESTAMPTZ '2026-03-03 15:00:00+00')
), s AS (
  SELECT 'errors' AS series, window_start, service, max_by(error_count, batch_id) AS stored_count FROM error_count_docs
  WHERE index_name = 'error-counts' GROUP BY 2, 3
  UNION ALL
  SELECT 'requests', window_start, service, max_by(request_count, batch_id) FROM request_count_docs
  WHERE index_name = 'request-counts' GROUP BY 2, 3
)
SELECT c.series, w AS window_start, w + INTERVAL 10 SECOND AS window_end, c.service, "count", stored_count, 1000000000000 AS batch_id
FROM c LEFT JOIN s ON s.series = c.series AND s.window_start = c.w AND s.service IS NOT DISTINCT FROM c.service
WHERE "count" IS DISTINCT FROM stored_count
"""), "window_start", "window_end")
