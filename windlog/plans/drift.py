"""Jobs that compare the logs with what is expected of them: message fields, catalog scenarios, independent services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlog.operators import drift, links
from windlog.plans.sql import utc_wall, with_parsed
from windlog.session import prepare
from windlog.sources import tables


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field on the topic by JSON type, with the values that the fixed log schema loses."""
    return drift.schema_drift(tables.log_records(prepare(spark), tables_dir))


def scenario_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog scenarios beside logged ones: unlisted, dead, or with latencies out of range."""
    return drift.scenario_drift(tables.log_records(prepare(spark), tables_dir), tables.scenario_catalog(spark, tables_dir))


def failure_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services whose errors rise and fall together, to trace an incident to a shared cause."""
    return links.failure_links(tables.log_records(prepare(spark), tables_dir), tables.scenario_catalog(spark, tables_dir))


SCHEMA_DRIFT_SQL = utc_wall(with_parsed("""
, f AS (
  SELECT broker_ts, "partition", "offset", e.key AS field, e.type AS t,
         coalesce(CASE e.key WHEN 'timestamp' THEN "timestamp" WHEN 'service' THEN service WHEN 'level' THEN level WHEN 'message' THEN message
                             WHEN 'response_time_ms' THEN response_time_ms::VARCHAR WHEN 'status_code' THEN status_code::VARCHAR END) IS NULL AS lost
  FROM (SELECT * FROM parsed WHERE is_object) p, json_each(p.json_str::JSON) e
), every AS (
  SELECT broker_ts, field, lost AND t <> 'NULL' AS lost,
         CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM f
  UNION ALL
  SELECT broker_ts, d.field, false, 'missing'
  FROM parsed p, unnest(['timestamp', 'service', 'level', 'message', 'response_time_ms', 'status_code']) AS d(field)
  WHERE is_object AND NOT list_contains(json_keys(p.json_str::JSON), d.field)
)
SELECT field, json_type, count(*)::BIGINT AS records, count(*) FILTER (WHERE lost)::BIGINT AS lost_records,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM every GROUP BY 1, 2
"""), "first_seen", "last_seen")

SCENARIO_DRIFT_SQL = with_parsed("""
, l AS (
  SELECT service, level, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern, status_code, response_time_ms AS rt
  FROM parsed WHERE service IS NOT NULL AND level IS NOT NULL AND message IS NOT NULL AND status_code IS NOT NULL
), c AS (
  SELECT *, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern FROM scenario_catalog
), a AS (
  SELECT service, level, pattern, status_code, list(action ORDER BY action) AS actions FROM c GROUP BY ALL
), n AS (
  SELECT service, level, pattern, status_code, count(*)::BIGINT AS records, min(rt) AS logged_min, max(rt) AS logged_max,
         count(*) FILTER (WHERE rt IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM c WHERE c.service = l.service AND c.level = l.level AND c.pattern = l.pattern AND c.status_code = l.status_code
                             AND l.rt BETWEEN c.rt_min AND c.rt_max))::BIGINT AS outside
  FROM l GROUP BY ALL
)
SELECT service, level, pattern, status_code, coalesce(actions, []) AS actions, coalesce(records, 0)::BIGINT AS records, logged_min, logged_max,
       CASE WHEN actions IS NOT NULL THEN coalesce(outside, 0) END AS out_of_range
FROM a FULL JOIN n USING (service, level, pattern, status_code)
""")

FAILURE_LINKS_SQL = with_parsed("""
, m AS (SELECT service, level, epoch_us(event_time) // 60000000 AS t FROM parsed WHERE event_time IS NOT NULL
), axis AS (SELECT unnest(range(min(t), max(t) + 1)) AS t FROM m
), e AS (SELECT service, t, count(*) AS n FROM m WHERE level = 'ERROR' AND service IN (SELECT service FROM scenario_catalog) GROUP BY 1, 2
), s AS (
  SELECT service, axis.t, coalesce(n, 0) AS n FROM (SELECT DISTINCT service FROM e) CROSS JOIN axis LEFT JOIN e USING (service, t)
)
SELECT a.service AS service_a, b.service AS service_b, sum(a.n)::BIGINT AS errors_a, sum(b.n)::BIGINT AS errors_b,
       count(*) FILTER (WHERE a.n > 0 AND b.n > 0)::BIGINT AS shared_minutes,
       CASE WHEN min(a.n) < max(a.n) AND min(b.n) < max(b.n) THEN round(corr(a.n, b.n), 4) END AS correlation
FROM s a JOIN s b ON a.t = b.t AND a.service < b.service GROUP BY 1, 2
""")
