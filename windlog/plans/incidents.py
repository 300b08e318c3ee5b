"""Jobs for the people on call: incidents, the error digest, lagging producers and silent services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlog.operators import incidents, lateness
from windlog.plans.sql import bucket, utc_wall, with_parsed
from windlog.session import prepare
from windlog.sources import tables


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each service's errors ran high: begin, end, severity, size and commonest message."""
    return incidents.error_incidents(tables.log_records(prepare(spark), tables_dir))


def error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What went wrong each day: error messages as patterns, beside the day before, new ones marked."""
    return incidents.error_digest(tables.log_records(prepare(spark), tables_dir))


def alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the fixed error thresholds fire for each service, and which would suit it."""
    return incidents.alert_thresholds(tables.log_records(prepare(spark), tables_dir), tables.scenario_catalog(spark, tables_dir))


def watermark_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that each watermark delay would put at risk, to choose the delay and find lagging producers."""
    return lateness.watermark_delay_report(tables.log_records(prepare(spark), tables_dir))


def service_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each known service fell silent for longest."""
    return lateness.service_silence(tables.log_records(prepare(spark), tables_dir), tables.scenario_catalog(spark, tables_dir))


ERROR_INCIDENTS_SQL = utc_wall(with_parsed(f"""
, b AS (
  SELECT service, {bucket('event_time', 300)} AS t, count(*) AS requests, count(*) FILTER (WHERE level = 'ERROR') AS errors
  FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, t - row_number() OVER (PARTITION BY service ORDER BY t) * INTERVAL 5 MINUTE AS run FROM b WHERE errors > 10
), m AS (
  SELECT g.service, g.run, message, count(*) AS n FROM parsed p
  JOIN g ON g.service IS NOT DISTINCT FROM p.service AND g.t = {bucket('event_time', 300)}
  WHERE level = 'ERROR' AND message IS NOT NULL GROUP BY 1, 2, 3
), top AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY service, run ORDER BY n DESC, message) = 1
)
SELECT g.service, min(t) AS start_time, max(t) + INTERVAL 5 MINUTE AS end_time,
       CASE WHEN max(errors) > 30 THEN 'critical' ELSE 'warning' END AS severity, sum(errors)::BIGINT AS errors,
       sum(requests)::BIGINT AS requests, max(errors)::BIGINT AS peak_errors, any_value(top.message) AS top_message
FROM g LEFT JOIN top ON top.service IS NOT DISTINCT FROM g.service AND top.run = g.run
GROUP BY g.service, g.run
"""), "start_time", "end_time")

ERROR_DIGEST_SQL = utc_wall(with_parsed("""
, d AS (
  SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, service,
         regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
         count(*)::BIGINT AS error_count, min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM parsed WHERE event_time IS NOT NULL AND level = 'ERROR' GROUP BY 1, 2, 3
)
SELECT d.day, d.service, d.pattern, d.error_count, coalesce(y.error_count, 0)::BIGINT AS previous_count,
       NOT EXISTS (SELECT 1 FROM d e WHERE e.day < d.day AND e.service IS NOT DISTINCT FROM d.service
                   AND e.pattern IS NOT DISTINCT FROM d.pattern) AS is_new, d.first_seen, d.last_seen
FROM d LEFT JOIN d y ON y.day = d.day - 1 AND y.service IS NOT DISTINCT FROM d.service AND y.pattern IS NOT DISTINCT FROM d.pattern
"""), "first_seen", "last_seen")

WATERMARK_DELAY_REPORT_SQL = with_parsed("""
, k AS (
  SELECT service, greatest(0, coalesce(epoch_us(max(event_time) OVER (
           ORDER BY epoch_us(broker_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(event_time), 0)) AS lag_us
  FROM parsed WHERE event_time IS NOT NULL
)
SELECT service, delay_s, count(*)::BIGINT AS records, count(*) FILTER (WHERE lag_us >= delay_s::BIGINT * 1000000)::BIGINT AS at_risk,
       (max(lag_us) // 1000)::BIGINT AS max_lag_ms
FROM k, unnest([10, 20, 60, 300, 3600, 10800]) AS u(delay_s) GROUP BY 1, 2
""")

SERVICE_SILENCE_SQL = utc_wall(with_parsed("""
, h AS (SELECT min(event_time) AS lo, max(event_time) AS hi FROM parsed
), own AS (
  SELECT c.service, event_time AS t, true AS real FROM (SELECT DISTINCT service FROM scenario_catalog) c
  JOIN parsed p ON p.service = c.service WHERE event_time IS NOT NULL
), points AS (
  SELECT * FROM own UNION ALL SELECT DISTINCT service, lo, false FROM scenario_catalog, h
  UNION ALL SELECT DISTINCT service, hi, false FROM scenario_catalog, h
), gaps AS (
  SELECT service, t AS a, lead(t) OVER (PARTITION BY service ORDER BY t) AS b FROM points
), best AS (
  SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY service ORDER BY b - a DESC NULLS LAST, a) = 1
), n AS (SELECT service, count(*) AS records, max(t) AS last_event FROM own GROUP BY 1)
SELECT best.service, coalesce(records, 0)::BIGINT AS records, last_event, a AS silence_start, b AS silence_end,
       (epoch_us(b) - epoch_us(a)) // 1000000 AS silence_s
FROM best LEFT JOIN n USING (service)
"""), "last_event", "silence_start", "silence_end")

ALERT_THRESHOLDS_SQL = with_parsed("""
, e AS (SELECT service, level, epoch_us(event_time) // 300000000 AS b FROM parsed WHERE event_time IS NOT NULL
), h AS (SELECT coalesce(max(b) - min(b) + 1, 0)::BIGINT AS buckets FROM e
), s AS (SELECT DISTINCT service FROM scenario_catalog
), c AS (SELECT service, b, count(*) AS n FROM e WHERE level = 'ERROR' GROUP BY 1, 2
), t AS (SELECT service, unnest(list_append(list(DISTINCT n), 0)) AS t FROM s LEFT JOIN c USING (service) GROUP BY 1
), above AS (
  SELECT service, t, (SELECT count(*) FROM c WHERE c.service = t.service AND c.n > t.t) AS more FROM t WHERE t IS NOT NULL
)
SELECT s.service, buckets, (SELECT count(*) FROM c WHERE c.service = s.service AND n BETWEEN 11 AND 30)::BIGINT AS warnings,
       (SELECT count(*) FROM c WHERE c.service = s.service AND n > 30)::BIGINT AS criticals,
       (SELECT min(t) FROM above a WHERE a.service = s.service AND more * 100 <= buckets)::BIGINT AS warning_above,
       (SELECT min(t) FROM above a WHERE a.service = s.service AND more * 1000 <= buckets)::BIGINT AS critical_above
FROM s, h
""")
