"""Drift between what producers log and what the jobs expect: message fields and catalog scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlog.functions import json as J
from windlog.operators.incidents import message_pattern
from windlog.operators.ingest import distinct_records, parsed_narrow
from windlog.schemas import INT_FIELDS, LOG_FIELD_NAMES, STRING_FIELDS

SCENARIO_KEY = ["service", "level", "pattern", "status_code"]


def _json_type(value: Column) -> Column:
    """The JSON name of a VARIANT's type."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    named = F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
    return named.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")


def schema_drift(records: DataFrame) -> DataFrame:
    """Every field that JSON objects on the topic carry, by JSON type, with how many values the log schema loses.

    A declared field that an object lacks counts under the type ``missing``. Each object becomes one row per field
    inside the scan's tasks, and only counts per field and type are shuffled.
    """
    decoded = distinct_records(records).select("broker_ts", J.parse_variant(J.decode_text(F.col("value"))).alias("_v"))
    members = decoded.select("broker_ts", *J.log_fields(F.col("_v")), F.try_variant_get("_v", "$", "map<string,variant>").alias("_members"))
    declared = F.array(*[F.lit(name) for name in LOG_FIELD_NAMES])
    # The declared fields that the parser takes over; all others are lost.
    taken = F.filter(F.array(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in (*STRING_FIELDS, *INT_FIELDS)]), lambda name: name.isNotNull())
    found = F.transform(F.map_entries("_members"), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    lacking = F.transform(F.array_except(declared, F.map_keys("_members")), lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
    fields = members.select("broker_ts", taken.alias("taken"), F.explode(F.concat(found, lacking)).alias("f")).select("broker_ts", "taken", "f.*")
    lost = ~F.col("json_type").isin("null", "missing") & ~F.array_contains("taken", F.col("field"))
    return fields.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lost).alias("lost_records"),
        F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))


def scenario_drift(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scenarios of the catalog beside those in the logs: unlisted ones, dead ones and latencies out of range.

    A scenario is a service, level, message pattern and status code. Records are first counted per scenario and
    latency, so the join with the catalog moves a few rows however many records one scenario has.
    """
    logged = parsed_narrow(records, "service", "level", "message", "status_code", "response_time_ms").na.drop(
        subset=["service", "level", "message", "status_code"])
    latencies = logged.groupBy("service", "level", message_pattern(F.col("message")).alias("pattern"), "status_code", "response_time_ms").agg(
        F.count(F.lit(1)).alias("n"))
    listed = catalog.groupBy("service", "level", message_pattern(F.col("message")).alias("pattern"), "status_code").agg(
        F.array_sort(F.collect_set("action")).alias("actions"), F.collect_set(F.struct("rt_min", "rt_max")).alias("ranges"))
    latency = F.col("response_time_ms")
    outside = latency.isNotNull() & ~F.exists("ranges", lambda r: latency.between(r["rt_min"], r["rt_max"]))
    return latencies.join(listed, SCENARIO_KEY, "full_outer").groupBy(*SCENARIO_KEY).agg(
        F.coalesce(F.first("actions"), F.array().cast("array<string>")).alias("actions"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"),
        F.min("response_time_ms").alias("logged_min"), F.max("response_time_ms").alias("logged_max"),
        F.sum(F.when(F.col("ranges").isNotNull(), F.when(outside, F.col("n")).otherwise(0))).alias("out_of_range"))
