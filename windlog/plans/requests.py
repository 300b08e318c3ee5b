"""Event-injection and catalog jobs: validate requests, resolve scenarios, expand
bursts, build the messages to publish, list services and generate log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog import config
from windlog.operators import scenarios as S
from windlog.session import new_run_dir, prepare, shared_dir
from windlog.sources import tables, topic
from windlog.sources.results import path_exists

SYNTHETIC_ROWS = 1_000_000
SEED = 42


def _validated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    catalog = tables.scenario_catalog(spark, tables_dir)
    return S.validate_requests(tables.log_requests(spark, tables_dir), catalog), catalog


def rejects_path(spark: SparkSession) -> str:
    """The table of rejected requests: the path in the session's settings, or one under the shared folder."""
    return spark.conf.get(config.REJECTS_CONF, None) or f"{shared_dir(spark)}/rejected_requests"


def _keep_rejects(spark: SparkSession, validated: DataFrame) -> None:
    """Add rejected requests to their table; those that it holds already aren't added again."""
    rejects, path = S.rejected(validated), rejects_path(spark)
    if path_exists(spark, f"{path}/_SUCCESS"):
        held = spark.read.schema(rejects.schema).parquet(path).select("request_id")
        rejects = rejects.join(held, "request_id", "left_anti").select(*rejects.columns)
    rejects.write.mode("append").parquet(path)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with its reject reason or effective event count; rejected ones also go to their own table."""
    validated, _ = _validated(prepare(spark), tables_dir)
    _keep_rejects(spark, validated)
    return validated.select("request_id", "reject_reason", "effective_count")


def scenario_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests that name an action, resolved to the scenario's fields."""
    validated, catalog = _validated(prepare(spark), tables_dir)
    return S.lookup_scenarios(validated, catalog).select(
        "request_id", "service", "action", "level", "message", "status_code", "rt_min", "rt_max")


def expand_requests(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each accepted request as its burst of log events."""
    validated, catalog = _validated(prepare(spark), tables_dir)
    return S.expand_requests(validated, catalog, seed)


def publish_events(events: DataFrame, landing: topic.LandingTopic, counts_path: str) -> None:
    """Publish events as messages, then add them to the running counts per (service, level).

    A failed publish raises and leaves the counts as they were. Each publish appends its own counts; readers sum them.
    """
    landing.publish(S.as_messages(events), extra_columns=["request_id", "event_no"])
    events.groupBy("service", "level").agg(F.count("*").alias("event_count")).write.mode("append").parquet(counts_path)


def inject_requests(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The injector: validate, build events, publish them as JSON messages, return what was published.

    Rejected requests are kept in their own table with the reason. Messages go
    to a landing topic in a fresh run folder; the result is read back from it,
    so only messages that were written are reported.
    """
    spark = prepare(spark)
    validated, catalog = _validated(spark, tables_dir)
    run = new_run_dir(spark, "inject")
    _keep_rejects(spark, validated)
    landing = topic.LandingTopic(f"{run}/topic")
    publish_events(S.expand_requests(validated, catalog, seed), landing, f"{run}/published_counts")
    return landing.read(spark).select("request_id", "event_no", F.col("value").cast("string").alias("value"))


def service_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known service with its ordered actions, levels and labels."""
    return S.service_listing(tables.scenario_catalog(prepare(spark), tables_dir))


def synthetic_logs(spark: SparkSession, tables_dir: str, n: int = SYNTHETIC_ROWS, seed: int = SEED) -> DataFrame:
    """A reproducible generated log table of ``n`` rows drawn from the catalog."""
    spark = prepare(spark)
    return S.synthetic_logs(spark, tables.scenario_catalog(spark, tables_dir), n, seed)


VALIDATE_REQUESTS_SQL = """
SELECT r.request_id,
  CASE WHEN r.service IS NULL OR r.service = '' THEN 'service_required'
       WHEN r.service NOT IN (SELECT service FROM scenario_catalog) THEN 'unknown_service'
       WHEN r.action IS NOT NULL AND r.action <> ''
            AND NOT EXISTS (SELECT 1 FROM scenario_catalog c WHERE c.service = r.service AND c.action = r.action)
         THEN 'unknown_action' END AS reject_reason,
  CASE WHEN r.service IS NULL OR r.service = '' THEN NULL
       WHEN r.service NOT IN (SELECT service FROM scenario_catalog) THEN NULL
       WHEN r.action IS NOT NULL AND r.action <> ''
            AND NOT EXISTS (SELECT 1 FROM scenario_catalog c WHERE c.service = r.service AND c.action = r.action)
         THEN NULL
       ELSE greatest(1, least(coalesce(r.count, 1), 1000)) END::INTEGER AS effective_count
FROM log_requests r
"""

SCENARIO_LOOKUP_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL})
SELECT r.request_id, r.service, r.action, c.level, c.message, c.status_code, c.rt_min, c.rt_max
FROM log_requests r JOIN v USING (request_id)
JOIN scenario_catalog c ON c.service = r.service AND c.action = r.action
WHERE v.reject_reason IS NULL AND r.action IS NOT NULL AND r.action <> ''
"""

SERVICE_CATALOG_SQL = """
SELECT service, list({'action': action, 'level': level, 'label': message} ORDER BY ordinal) AS actions
FROM scenario_catalog GROUP BY service
"""
