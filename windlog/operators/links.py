"""Services whose errors rise and fall together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlog import config
from windlog.operators.ingest import parsed_narrow
from windlog.operators.joins import broadcast_if_small
from windlog.session import new_run_dir
from windlog.sources.tables import stored

#: Most services that are broadcast.
MAX_BROADCAST_SERVICES = 10_000


def failure_links(records: DataFrame, catalog: DataFrame, *, width_s: int = 60, level: str = config.ERROR_LEVEL) -> DataFrame:
    """Correlation of the errors per minute of each two known services that had errors.

    Minutes without errors count as 0 but are never made into rows: the sums that a correlation needs come from the
    minutes with errors and from the number of minutes. Sums are exact decimals. The result has a row for each pair
    of services, so pairs are made from the short list of services, and never from records.
    """
    minute = F.floor(F.unix_micros("event_time") / (width_s * 1_000_000))
    events = parsed_narrow(records, "event_time", "service", "level").filter(F.col("event_time").isNotNull())
    counts = events.groupBy("service", minute.alias("minute")).agg(F.count_if(F.col("level") == F.lit(level)).alias("errors"))
    # Read three times below; one row per service and minute.
    counts = stored(counts, new_run_dir(records.sparkSession, "minutes"))
    span = counts.agg((F.max("minute") - F.min("minute") + 1).cast("decimal(19,0)").alias("minutes"))
    known = broadcast_if_small(catalog.select("service").distinct(), MAX_BROADCAST_SERVICES)
    errors = counts.filter(F.col("errors") > 0).join(known, "service", "left_semi")

    totals = errors.groupBy("service").agg(F.sum("errors").alias("sum"), F.sum(F.col("errors") * F.col("errors")).alias("squares"))
    one, other = (totals.select(F.col("service").alias(f"service_{x}"), F.col("sum").alias(f"errors_{x}"), F.col("squares").alias(f"squares_{x}"))
                  for x in "ab")
    pairs = one.join(broadcast_if_small(other, MAX_BROADCAST_SERVICES), F.col("service_a") < F.col("service_b"))
    left, right = (errors.select("minute", F.col("service").alias(f"service_{x}"), F.col("errors").alias(f"n_{x}")) for x in "ab")
    shared = left.join(right, "minute").filter(F.col("service_a") < F.col("service_b")).groupBy("service_a", "service_b").agg(
        F.count(F.lit(1)).alias("shared_minutes"), F.sum(F.col("n_a") * F.col("n_b")).alias("products"))

    def exact(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(19,0)")

    def spread(x: str):
        return (F.col("minutes") * exact(f"squares_{x}") - exact(f"errors_{x}") * exact(f"errors_{x}")).cast("double")
    together = (F.col("minutes") * exact("products") - exact("errors_a") * exact("errors_b")).cast("double")
    varied = (spread("a") > 0) & (spread("b") > 0)
    return pairs.join(shared, ["service_a", "service_b"], "left").join(F.broadcast(span)).select(
        "service_a", "service_b", "errors_a", "errors_b", F.coalesce("shared_minutes", F.lit(0)).alias("shared_minutes"),
        F.when(varied, F.round(together / (F.sqrt(spread("a")) * F.sqrt(spread("b"))), 4)).alias("correlation"))
