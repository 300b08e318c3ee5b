"""The scenario catalog and what is built from it: request validation, scenario
lookup, burst expansion, injected messages, the service listing and generated
log tables. The catalog is a small dimension; it is broadcast after a size check."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlog import config
from windlog.functions import draws
from windlog.functions.json import to_log_json
from windlog.functions.metrics import clamp_burst
from windlog.functions.time import event_text
from windlog.operators.joins import broadcast_if_small

# Largest catalog broadcast as is; a larger one is joined by shuffle.
MAX_BROADCAST_SCENARIOS = 100_000

GENERATION_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, MAX_BROADCAST_SCENARIOS)


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def validate_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each request with a reject reason (NULL when accepted) and its effective event count.

    Reasons, in order: 'service_required' (NULL or empty service),
    'unknown_service' (not exactly a catalog service), 'unknown_action' (an
    action that the service does not have). Accepted requests send their
    count clamped to 1..1000, with a NULL count as 1.
    """
    services = _small(catalog.select("service").distinct().withColumn("_known_service", F.lit(True)))
    actions = _small(catalog.select("service", "action").distinct().withColumn("_known_action", F.lit(True)))
    joined = requests.join(services, "service", "left").join(actions, ["service", "action"], "left")
    reason = (F.when(_blank("service"), F.lit("service_required"))
              .when(F.col("_known_service").isNull(), F.lit("unknown_service"))
              .when(~_blank("action") & F.col("_known_action").isNull(), F.lit("unknown_action")))
    out = joined.withColumn("reject_reason", reason)
    return out.withColumn("effective_count",
                          F.when(F.col("reject_reason").isNull(), clamp_burst(F.col("count"))).cast("int")) \
        .select(*requests.columns, "reject_reason", "effective_count")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNotNull())


def lookup_scenarios(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted requests that name an action, with the scenario's level, message, status and range."""
    named = accepted(validated).filter(~_blank("action"))
    scen = _small(catalog.select("service", "action", "level", "message", "status_code", "rt_min", "rt_max"))
    return named.join(scen, ["service", "action"], "inner")


def _positioned(catalog: DataFrame) -> DataFrame:
    """Catalog rows with their position within the service (by ordinal) and the service's size."""
    w = Window.partitionBy("service").orderBy("ordinal")
    return (catalog.withColumn("_pos", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("service")).cast("int")))


def expand_requests(validated: DataFrame, catalog: DataFrame, seed: int = 0) -> DataFrame:
    """Each accepted request as its burst of events, event_no 1..effective_count.

    With an action every event is that scenario; without one each event draws
    a scenario of the service uniformly. Latency is uniform in the scenario's
    range, both ends included. Draws hash (seed, request_id, event_no), so
    they do not depend on partitioning.
    """
    ok = accepted(validated).select("request_id", "requested_at", "service",
                                    F.when(~_blank("action"), F.col("action")).alias("action"),
                                    "effective_count")
    events = ok.select("request_id", "requested_at", "service", "action",
                       F.explode(F.sequence(F.lit(1), F.col("effective_count"))).alias("event_no"))
    pos = _positioned(catalog)
    sizes = _small(pos.select("service", "_n").distinct())
    by_pos = _small(pos.select("service", "_pos", F.col("action").alias("_action"), "level", "message",
                               "status_code", "rt_min", "rt_max"))
    by_action = _small(pos.select("service", F.col("_pos").alias("_apos"), F.col("action")))
    ids = (F.col("request_id"), F.col("event_no"))
    with_n = events.join(sizes, "service", "inner").join(by_action, ["service", "action"], "left")
    pick = F.coalesce(F.col("_apos"),
                      draws.int_draw(seed, "scenario", F.lit(0), F.col("_n") - F.lit(1), *ids))
    chosen = with_n.withColumn("_pos", pick).join(by_pos, ["service", "_pos"], "inner")
    return chosen.select(
        "request_id", F.col("event_no").cast("int").alias("event_no"),
        event_text(F.col("requested_at")).alias("timestamp"), "service", "level", "message",
        draws.int_draw(seed, "latency", F.col("rt_min"), F.col("rt_max"), *ids).alias("response_time_ms"),
        "status_code")


def as_messages(events: DataFrame) -> DataFrame:
    """Events as unkeyed JSON messages with all six keys, keyed by (request_id, event_no)."""
    return events.select("request_id", "event_no", to_log_json(keep_nulls=True).alias("value"))


def service_listing(catalog: DataFrame) -> DataFrame:
    """Each service with its scenarios ordered by ordinal: action, level and label."""
    per = catalog.groupBy("service").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "action", "level", F.col("message").alias("label"))))
        .alias("_items"))
    return per.select("service", F.transform("_items", lambda x: F.struct(
        x["action"].alias("action"), x["level"].alias("level"), x["label"].alias("label"))).alias("actions"))


def level_weight(level_col, weights: dict = config.LEVEL_WEIGHTS, other: int = config.OTHER_WEIGHT):
    expr = F.lit(other)
    for lvl, w in weights.items():
        expr = F.when(level_col == F.lit(lvl), F.lit(w)).otherwise(expr)
    return expr


def weight_units(catalog: DataFrame, weights: dict = config.LEVEL_WEIGHTS,
                 other: int = config.OTHER_WEIGHT) -> DataFrame:
    """The catalog with each scenario repeated once per weight unit, numbered within its service.

    A unit is the greatest common divisor of the weights, so a uniform draw of
    a unit picks each scenario with probability weight / service total, and
    the pick is an equi-join instead of a range join.
    """
    unit = reduce(gcd, list(weights.values()) + [other])
    units = (level_weight(F.col("level"), weights, other) / F.lit(unit)).cast("int")
    rep = catalog.select("*", F.explode(F.sequence(F.lit(1), units)).alias("_rep"))
    w = Window.partitionBy("service").orderBy("ordinal", "_rep")
    return (rep.withColumn("_unit", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("_units", F.count(F.lit(1)).over(Window.partitionBy("service")).cast("int"))
            .drop("_rep"))


def synthetic_logs(spark: SparkSession, catalog: DataFrame, n: int, seed: int = 0,
                   start: dt.datetime = GENERATION_START,
                   per_second: int = config.GENERATED_EVENTS_PER_SECOND,
                   num_partitions: int | None = None) -> DataFrame:
    """A reproducible log table of ``n`` rows.

    Row i gets timestamp start + floor(i / per_second) seconds, a service drawn
    uniformly from the catalog's services, a scenario of it drawn by level
    weight, and a latency uniform in the scenario's range. Every draw hashes
    (seed, purpose, row_id).
    """
    services = catalog.select("service").distinct()
    # Services are numbered by name; the catalog is small, so one ordered window is cheap.
    svc_idx = _small(services.withColumn("_s", (F.row_number().over(Window.orderBy("service")) - 1).cast("int")))
    n_services = services.agg(F.count(F.lit(1)).cast("int"))
    units = _small(weight_units(catalog))
    unit_counts = _small(units.select("service", "_units").distinct())
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    rid = F.col("id")
    with_ns = rows.withColumn("_ns", n_services.scalar())
    picked = with_ns.withColumn("_s", draws.int_draw(seed, "service", F.lit(0), F.col("_ns") - F.lit(1), rid))
    svc = picked.join(svc_idx.select("_s", "service"), "_s", "inner").join(unit_counts, "service", "inner")
    scen = svc.withColumn("_unit", draws.int_draw(seed, "scenario", F.lit(0), F.col("_units") - F.lit(1), rid))
    full = scen.join(units.select("service", "_unit", "level", "message", "status_code", "rt_min", "rt_max"),
                     ["service", "_unit"], "inner")
    base = int(start.timestamp())
    ts = F.timestamp_seconds(F.lit(base) + F.floor(rid / F.lit(per_second)))
    return full.select(
        rid.alias("row_id"), event_text(ts).alias("timestamp"), "service", "level", "message",
        draws.int_draw(seed, "latency", F.col("rt_min"), F.col("rt_max"), rid).alias("response_time_ms"),
        "status_code")
