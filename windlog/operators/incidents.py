"""Error incidents and the daily digest of error messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlog import config
from windlog.functions.time import bucket_start
from windlog.operators.ingest import filter_level, parsed_narrow
from windlog.session import new_run_dir
from windlog.sources.tables import stored

BUCKET_S = 300


def error_incidents(records: DataFrame, *, width_s: int = BUCKET_S, warning: int = config.WARNING_ABOVE,
                    critical: int = config.CRITICAL_ABOVE, level: str = config.ERROR_LEVEL) -> DataFrame:
    """Unbroken runs of buckets in which a service has more than ``warning`` errors, one row per run.

    Payloads are parsed once, for counts per service, bucket and error message, which are written to a folder of this
    run. Runs are found among at most one row per service and bucket, and messages are then added up only for errors
    inside a run; ties go to the first message in binary order.
    """
    events = parsed_narrow(records, "event_time", "service", "level", "message").filter(F.col("event_time").isNotNull())
    events = events.withColumn("bucket", bucket_start(F.col("event_time"), width_s))
    is_error = F.coalesce(F.col("level") == F.lit(level), F.lit(False))
    counts = events.groupBy("service", "bucket", is_error.alias("is_error"), F.when(is_error, F.col("message")).alias("message")).count()
    counts = stored(counts, new_run_dir(records.sparkSession, "error-messages"))
    buckets = counts.groupBy("service", "bucket").agg(
        F.sum(F.when(F.col("is_error"), F.col("count")).otherwise(0)).alias("errors"), F.sum("count").alias("requests"))
    by_time = Window.partitionBy("service").orderBy("bucket")
    step = F.unix_micros("bucket") - F.unix_micros(F.lag("bucket").over(by_time))
    begins = F.coalesce(step != width_s * 1_000_000, F.lit(True)).cast("int")
    placed = (buckets.filter(F.col("errors") > warning).withColumn("begins", begins)
              .withColumn("run", F.sum("begins").over(by_time)))
    runs = placed.groupBy("service", "run").agg(
        F.min("bucket").alias("start_time"), F.max("bucket").alias("last"), F.max("errors").alias("peak_errors"),
        F.sum("errors").alias("errors"), F.sum("requests").alias("requests"))

    inside = placed.select(F.col("service").alias("s"), F.col("bucket").alias("b"), "run")
    messages = counts.filter(F.col("is_error") & F.col("message").isNotNull())
    counted = (messages.join(inside, F.col("service").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
               .groupBy("s", "run", "message").agg(F.sum("count").alias("times")))
    first = F.row_number().over(Window.partitionBy("s", "run").orderBy(F.desc("times"), "message"))
    top = (counted.withColumn("place", first).filter(F.col("place") == 1)
           .select("s", F.col("run").alias("r"), F.col("message").alias("top_message")))
    severity = F.when(F.col("peak_errors") > critical, "critical").otherwise("warning")
    return (runs.join(top, F.col("service").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r")), "left")
            .select("service", "start_time", F.timestamp_micros(F.unix_micros("last") + width_s * 1_000_000).alias("end_time"),
                    severity.alias("severity"), "errors", "requests", "peak_errors", "top_message"))


def message_pattern(message: Column) -> Column:
    """A message's first line with every run of digits as one ``#``."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "#")


def error_digest(records: DataFrame, *, level: str = config.ERROR_LEVEL) -> DataFrame:
    """Errors per day, service and message pattern, beside the day before, with a mark on patterns new that day.

    A pattern has at most one row per day, so what came earlier is found among those few rows.
    """
    events = parsed_narrow(records, "event_time", "service", "level", "message")
    errors = filter_level(events, level).filter(F.col("event_time").isNotNull())
    days = errors.groupBy(F.to_date("event_time").alias("day"), "service", message_pattern(F.col("message")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("error_count"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    earlier = Window.partitionBy("service", "pattern").orderBy("day")
    day_before = F.lag("day").over(earlier)
    previous = F.when(day_before == F.date_sub("day", 1), F.lag("error_count").over(earlier)).otherwise(0)
    return days.select("day", "service", "pattern", "error_count", previous.alias("previous_count"),
                       day_before.isNull().alias("is_new"), "first_seen", "last_seen")


def alert_thresholds(records: DataFrame, catalog: DataFrame, *, width_s: int = BUCKET_S, warning: int = config.WARNING_ABOVE,
                     critical: int = config.CRITICAL_ABOVE, level: str = config.ERROR_LEVEL) -> DataFrame:
    """Per known service: how many buckets the fixed thresholds grade, and thresholds that 1% and 0.1% of them would pass.

    Buckets without errors count too, but only those with errors are rows; thresholds are read from how often each
    number of errors occurs, so no list of buckets is gathered.
    """
    events = parsed_narrow(records, "event_time", "service", "level").filter(F.col("event_time").isNotNull())
    events = events.withColumn("bucket", F.floor(F.unix_micros("event_time") / (width_s * 1_000_000)))
    every = events.agg(F.coalesce(F.max("bucket") - F.min("bucket") + 1, F.lit(0)).alias("buckets"))
    services = catalog.select("service").distinct()
    errors = filter_level(events, level).groupBy("service", "bucket").agg(F.count(F.lit(1)).alias("errors"))
    spread = errors.groupBy("service", "errors").agg(F.count(F.lit(1)).alias("times"))
    spread = spread.unionByName(services.select("service", F.lit(0).cast("long").alias("errors"), F.lit(0).cast("long").alias("times")))
    more = F.sum("times").over(Window.partitionBy("service").orderBy(F.desc("errors"))) - F.col("times")
    # One row, so joining it to every number of errors costs nothing.
    graded = spread.withColumn("more", more).join(F.broadcast(every)).groupBy("service", "buckets").agg(
        F.sum(F.when((F.col("errors") > warning) & (F.col("errors") <= critical), F.col("times")).otherwise(0)).alias("warnings"),
        F.sum(F.when(F.col("errors") > critical, F.col("times")).otherwise(0)).alias("criticals"),
        F.min(F.when(F.col("more") * 100 <= F.col("buckets"), F.col("errors"))).alias("warning_above"),
        F.min(F.when(F.col("more") * 1000 <= F.col("buckets"), F.col("errors"))).alias("critical_above"))
    return graded.join(services, "service", "left_semi").select("service", "buckets", "warnings", "criticals", "warning_above", "critical_above")
