"""Dashboard jobs over the stored count series.

Readers collapse revisions to the current count per window first, except the
job that reproduces the original over-counting chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog import config
from windlog.functions.time import window_text
from windlog.operators import dashboard as D
from windlog.operators import revisions as R
from windlog.plans.sql import bucket, iso_z, utc_wall
from windlog.session import prepare
from windlog.sources import tables

# The viewer's default range: the hot service's afternoon outage on the second day.
RANGE_LO = "2026-03-03T13:00:00Z"
RANGE_HI = "2026-03-03T16:00:00Z"
HOUR = 3600


def _current(docs: DataFrame, index_name: str, count_col: str, lo=None, hi=None) -> DataFrame:
    """Latest revision per (window_start, service) of one store, optionally in a range.

    The range filter is on a grouping key, so applying it before the collapse
    is exact and lets it reach the scan.
    """
    rows = R.store_rows(docs, index_name)
    if lo is not None:
        rows = D.filter_time_range(rows, lo, hi)
    return R.latest_revisions(rows, count_col)


def graded_chart(docs: DataFrame, catalog: DataFrame, *, index_name: str, count_col: str, out_col: str,
                 lo=RANGE_LO, hi=RANGE_HI, width_s: int | None = None, latest: bool = True,
                 fill: bool = False) -> DataFrame:
    """The chart dataset: (key, service, ``out_col``, status) for known services in [lo, hi]."""
    width = width_s or D.choose_width(lo, hi)
    if latest:
        counts = _current(docs, index_name, count_col, lo, hi)
    else:
        counts = D.filter_time_range(R.store_rows(docs, index_name), lo, hi)
    services = D.known_services(catalog)
    counts = D.filter_services(counts, services)
    sparse = D.rebucket(counts, count_col, width, out_col)
    if fill:
        sparse = D.fill_gaps(sparse, services, lo, hi, width, out_col)
    return D.grade(sparse, out_col).select("key", "service", out_col, "status")


def error_dashboard(spark: SparkSession, tables_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Current error counts in [lo, hi], 5-minute buckets per known service, graded."""
    spark = prepare(spark)
    return graded_chart(tables.error_count_docs(spark, tables_dir), tables.scenario_catalog(spark, tables_dir),
                        index_name=config.ERROR_INDEX, count_col="error_count", out_col="errors", lo=lo, hi=hi)


def request_dashboard(spark: SparkSession, tables_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """The same graded chart for request counts."""
    spark = prepare(spark)
    return graded_chart(tables.request_count_docs(spark, tables_dir), tables.scenario_catalog(spark, tables_dir),
                        index_name=config.REQUEST_INDEX, count_col="request_count", out_col="requests",
                        lo=lo, hi=hi)


def error_dashboard_filled(spark: SparkSession, tables_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """The error chart with every bucket and known service present, empty cells 0."""
    spark = prepare(spark)
    return graded_chart(tables.error_count_docs(spark, tables_dir), tables.scenario_catalog(spark, tables_dir),
                        index_name=config.ERROR_INDEX, count_col="error_count", out_col="errors",
                        lo=lo, hi=hi, fill=True)


def dashboard_revision_sum(spark: SparkSession, tables_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """The original chart's numbers: every stored revision and repeated row summed."""
    spark = prepare(spark)
    return graded_chart(tables.error_count_docs(spark, tables_dir), tables.scenario_catalog(spark, tables_dir),
                        index_name=config.ERROR_INDEX, count_col="error_count", out_col="errors",
                        lo=lo, hi=hi, latest=False)


def time_histogram(spark: SparkSession, tables_dir: str, width_s: int = HOUR) -> DataFrame:
    """Current request counts regrouped into one-hour buckets: windows and summed requests."""
    current = _current(tables.request_count_docs(prepare(spark), tables_dir), config.REQUEST_INDEX,
                       "request_count")
    return (current.groupBy(D.bucket_start(F.col("window_start"), width_s).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("windows"), F.sum("request_count").cast("long").alias("requests")))


def auto_interval_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current error counts re-bucketed with the width chosen from their own time range."""
    current = _current(tables.error_count_docs(prepare(spark), tables_dir), config.ERROR_INDEX, "error_count")
    return D.auto_histogram(current, "error_count")


def errors_by_bucket_service(spark: SparkSession, tables_dir: str, width_s: int = HOUR) -> DataFrame:
    """Per hour, the sorted list of services with their summed current error counts."""
    current = _current(tables.error_count_docs(prepare(spark), tables_dir), config.ERROR_INDEX, "error_count")
    return D.nested_by_service(current, "error_count", width_s)


def flatten_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-hour service lists unnested to (key, service, errors)."""
    return D.flatten_buckets(errors_by_bucket_service(spark, tables_dir))


def top_services_per_bucket(spark: SparkSession, tables_dir: str, width_s: int = HOUR) -> DataFrame:
    """Per hour, the ten services with the most stored documents."""
    docs = R.store_rows(tables.error_count_docs(prepare(spark), tables_dir), config.ERROR_INDEX)
    return D.top_services(docs, "error_count", width_s)


def filter_time_range(spark: SparkSession, tables_dir: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Every stored row (all stores) with window_start in [lo, hi], unchanged."""
    return D.filter_time_range(tables.error_count_docs(prepare(spark), tables_dir), lo, hi)


def filter_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row whose service is a catalog service, unchanged."""
    spark = prepare(spark)
    docs = tables.error_count_docs(spark, tables_dir)
    out = D.filter_services(docs, D.known_services(tables.scenario_catalog(spark, tables_dir)))
    return out.select(*docs.columns)


def classify_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current 10-second error count graded normal, warning or critical."""
    current = _current(tables.error_count_docs(prepare(spark), tables_dir), config.ERROR_INDEX, "error_count")
    return D.grade(current.select("window_start", "service", "error_count"), "error_count")


def format_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current error counts in the stored document shape, bounds as ISO text."""
    current = _current(tables.error_count_docs(prepare(spark), tables_dir), config.ERROR_INDEX, "error_count")
    return current.select(window_text(F.col("window_start")).alias("window_start"),
                          window_text(F.col("window_end")).alias("window_end"), "service", "error_count")


def latest_results(spark: SparkSession, tables_dir: str, n: int = config.LATEST_LENGTH) -> DataFrame:
    """The five newest stored rows of the error series."""
    docs = R.store_rows(tables.error_count_docs(prepare(spark), tables_dir), config.ERROR_INDEX)
    return D.newest_rows(docs, n).select("rank", "window_start", "window_end", "service", "error_count",
                                         "batch_id")


_RANGE = "window_start BETWEEN TIMESTAMPTZ '2026-03-03 13:00:00+00' AND TIMESTAMPTZ '2026-03-03 16:00:00+00'"


def _latest(table: str, index: str, count: str, where: str = "TRUE") -> str:
    return f"""
    SELECT window_start, service, max_by(window_end, batch_id) AS window_end,
           max_by({count}, batch_id) AS {count}, max(batch_id) AS batch_id
    FROM {table} WHERE index_name = '{index}' AND {where}
    GROUP BY window_start, service"""


def _chart(table, index, count, out, latest=True) -> str:
    src = _latest(table, index, count, _RANGE) if latest else \
        f"SELECT * FROM {table} WHERE index_name = '{index}' AND {_RANGE}"
    return f"""
    WITH cur AS ({src}),
    known AS (SELECT * FROM cur WHERE service IN (SELECT service FROM scenario_catalog)),
    b AS (SELECT {bucket('window_start', 300)} AS key, service, sum({count})::BIGINT AS {out}
          FROM known GROUP BY 1, 2)
    SELECT key, service, {out},
           CASE WHEN {out} > 30 THEN 'critical' WHEN {out} > 10 THEN 'warning' ELSE 'normal' END AS status
    FROM b"""


ERROR_DASHBOARD_SQL = _chart("error_count_docs", "error-counts", "error_count", "errors")
REQUEST_DASHBOARD_SQL = _chart("request_count_docs", "request-counts", "request_count", "requests")
DASHBOARD_REVISION_SUM_SQL = _chart("error_count_docs", "error-counts", "error_count", "errors", latest=False)

ERROR_DASHBOARD_FILLED_SQL = f"""
WITH chart AS ({ERROR_DASHBOARD_SQL}),
spine AS (
  SELECT k.key, s.service
  FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-03 13:00:00+00', TIMESTAMPTZ '2026-03-03 16:00:00+00',
                                      INTERVAL 5 MINUTE)) AS key) k,
       (SELECT DISTINCT service FROM scenario_catalog) s)
SELECT spine.key, spine.service, coalesce(chart.errors, 0)::BIGINT AS errors,
       CASE WHEN coalesce(chart.errors, 0) > 30 THEN 'critical'
            WHEN coalesce(chart.errors, 0) > 10 THEN 'warning' ELSE 'normal' END AS status
FROM spine LEFT JOIN chart ON spine.key = chart.key AND spine.service = chart.service
"""

TIME_HISTOGRAM_SQL = f"""
WITH cur AS ({_latest('request_count_docs', 'request-counts', 'request_count')})
SELECT {bucket('window_start', 3600)} AS bucket_start, count(*)::BIGINT AS windows,
       sum(request_count)::BIGINT AS requests
FROM cur GROUP BY 1
"""

AUTO_INTERVAL_HISTOGRAM_SQL = f"""
WITH cur AS ({_latest('error_count_docs', 'error-counts', 'error_count')}),
span AS (SELECT epoch(max(window_start)) - epoch(min(window_start)) AS s FROM cur),
w AS (SELECT coalesce((SELECT min(x) FROM unnest([10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400,
                                                  604800, 2592000]) t(x)
                       WHERE (SELECT s FROM span) / x <= 50), 2592000)::INTEGER AS width_s)
SELECT to_timestamp(floor(epoch(window_start) / (SELECT width_s FROM w)) * (SELECT width_s FROM w))
         AS bucket_start,
       (SELECT width_s FROM w) AS width_s, sum(error_count)::BIGINT AS errors
FROM cur GROUP BY 1
"""

ERRORS_BY_BUCKET_SERVICE_SQL = f"""
WITH cur AS ({_latest('error_count_docs', 'error-counts', 'error_count')}),
per AS (SELECT {bucket('window_start', 3600)} AS bucket_start, service, sum(error_count)::BIGINT AS total_errors
        FROM cur WHERE service IS NOT NULL GROUP BY 1, 2)
SELECT bucket_start, list({{'service': service, 'total_errors': total_errors}} ORDER BY service) AS by_service
FROM per GROUP BY 1
"""

FLATTEN_BUCKETS_SQL = f"""
WITH cur AS ({_latest('error_count_docs', 'error-counts', 'error_count')})
SELECT {bucket('window_start', 3600)} AS key, service, sum(error_count)::BIGINT AS errors
FROM cur WHERE service IS NOT NULL GROUP BY 1, 2
"""

TOP_SERVICES_PER_BUCKET_SQL = f"""
WITH per AS (
  SELECT {bucket('window_start', 3600)} AS bucket_start, service, count(*)::BIGINT AS doc_count,
         sum(error_count)::BIGINT AS errors
  FROM error_count_docs WHERE index_name = 'error-counts' AND service IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY doc_count DESC, service ASC)::INTEGER
                  AS rank FROM per)
SELECT bucket_start, rank, service, doc_count, errors FROM ranked WHERE rank <= 10
"""

FILTER_TIME_RANGE_SQL = f"SELECT * FROM error_count_docs WHERE {_RANGE}"

FILTER_SERVICES_SQL = """
SELECT * FROM error_count_docs WHERE service IN (SELECT service FROM scenario_catalog)
"""

CLASSIFY_SEVERITY_SQL = f"""
WITH cur AS ({_latest('error_count_docs', 'error-counts', 'error_count')})
SELECT window_start, service, error_count,
       CASE WHEN error_count > 30 THEN 'critical' WHEN error_count > 10 THEN 'warning' ELSE 'normal' END AS status
FROM cur
"""

FORMAT_WINDOWS_SQL = f"""
WITH cur AS ({_latest('error_count_docs', 'error-counts', 'error_count')})
SELECT {iso_z('window_start')} AS window_start, {iso_z('window_end')} AS window_end, service, error_count
FROM cur
"""

LATEST_RESULTS_SQL = """
SELECT row_number() OVER (ORDER BY window_start DESC, service ASC NULLS FIRST, batch_id DESC)::INTEGER AS rank,
       window_start, window_end, service, error_count, batch_id
FROM error_count_docs WHERE index_name = 'error-counts'
ORDER BY window_start DESC, service ASC NULLS FIRST, batch_id DESC LIMIT 5
"""


# Timestamps as UTC wall-clock values, the form Spark returns them in.
ERROR_DASHBOARD_SQL = utc_wall(ERROR_DASHBOARD_SQL, 'key')
REQUEST_DASHBOARD_SQL = utc_wall(REQUEST_DASHBOARD_SQL, 'key')
DASHBOARD_REVISION_SUM_SQL = utc_wall(DASHBOARD_REVISION_SUM_SQL, 'key')
ERROR_DASHBOARD_FILLED_SQL = utc_wall(ERROR_DASHBOARD_FILLED_SQL, 'key')
TIME_HISTOGRAM_SQL = utc_wall(TIME_HISTOGRAM_SQL, 'bucket_start')
AUTO_INTERVAL_HISTOGRAM_SQL = utc_wall(AUTO_INTERVAL_HISTOGRAM_SQL, 'bucket_start')
ERRORS_BY_BUCKET_SERVICE_SQL = utc_wall(ERRORS_BY_BUCKET_SERVICE_SQL, 'bucket_start')
FLATTEN_BUCKETS_SQL = utc_wall(FLATTEN_BUCKETS_SQL, 'key')
TOP_SERVICES_PER_BUCKET_SQL = utc_wall(TOP_SERVICES_PER_BUCKET_SQL, 'bucket_start')
FILTER_TIME_RANGE_SQL = utc_wall(FILTER_TIME_RANGE_SQL, 'window_start', 'window_end')
FILTER_SERVICES_SQL = utc_wall(FILTER_SERVICES_SQL, 'window_start', 'window_end')
CLASSIFY_SEVERITY_SQL = utc_wall(CLASSIFY_SEVERITY_SQL, 'window_start')
LATEST_RESULTS_SQL = utc_wall(LATEST_RESULTS_SQL, 'window_start', 'window_end')
