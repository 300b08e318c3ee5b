"""How late records arrive, and how long services stay silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlog.operators.ingest import parsed_narrow
from windlog.operators.joins import broadcast_if_small

#: Watermark delays compared by the report, in seconds.
DELAYS_S = (10, 20, 60, 300, 3600, 10800)
MAX_BROADCAST_SERVICES = 100_000
_SLICE = 10_000_000


def arrival_lag(events: DataFrame) -> DataFrame:
    """Adds ``lag_us``: how far a record lies behind the newest event time among all that arrived strictly earlier.

    The running maximum is taken in steps: inside ten seconds of arrival, over such slices inside a day, and over days.
    No window holds more than the records of a slice, the slices of a day, or one row per day.
    """
    arrived, event = F.unix_micros("broker_ts"), F.unix_micros("event_time")
    events = events.withColumns({"_at": arrived, "_event": event, "_slice": F.floor(arrived / _SLICE), "_day": F.to_date("broker_ts")})
    before = Window.unboundedPreceding, -1
    slices = events.groupBy("_day", "_slice").agg(F.max("_event").alias("_top"))
    days = slices.groupBy("_day").agg(F.max("_top").alias("_top")).select(
        F.col("_day").alias("_of_day"), F.max("_top").over(Window.orderBy("_day").rowsBetween(*before)).alias("_days_before"))
    slices = slices.select(F.col("_slice").alias("_of_slice"), "_day", F.max("_top").over(
        Window.partitionBy("_day").orderBy("_slice").rowsBetween(*before)).alias("_slices_before"))
    earlier = slices.join(days, F.col("_day") == F.col("_of_day")).select("_of_slice", F.greatest("_slices_before", "_days_before").alias("_before"))
    inside = F.max("_event").over(Window.partitionBy("_slice").orderBy("_at").rangeBetween(*before))
    return (events.withColumn("_inside", inside).join(earlier, F.col("_slice") == F.col("_of_slice"))
            .withColumn("lag_us", F.greatest(F.coalesce(F.greatest("_inside", "_before") - F.col("_event"), F.lit(0)), F.lit(0)))
            .drop("_at", "_event", "_slice", "_day", "_of_slice", "_before", "_inside"))


def watermark_delay_report(records: DataFrame, delays_s: tuple[int, ...] = DELAYS_S) -> DataFrame:
    """Per service and delay: its records, how many of them that delay puts at risk, and its largest lag."""
    events = parsed_narrow(records.select("partition", "offset", "broker_ts", "value"), "broker_ts", "event_time", "service")
    late = arrival_lag(events.filter(F.col("event_time").isNotNull()))
    at_risk = [F.count_if(F.col("lag_us") >= d * 1_000_000).alias(f"_{d}") for d in delays_s]
    totals = late.groupBy("service").agg(F.count(F.lit(1)).alias("records"), F.floor(F.max("lag_us") / 1000).alias("max_lag_ms"), *at_risk)
    rows = F.explode(F.array(*(F.struct(F.lit(d).alias("delay_s"), F.col(f"_{d}").alias("at_risk")) for d in delays_s)))
    return totals.withColumn("row", rows).select("service", "row.delay_s", "records", "row.at_risk", "max_lag_ms")


def _longest(start: str, gap: str) -> Column:
    """The longest gap and minus its start, so that the earliest of equal ones wins."""
    return F.max(F.struct(F.col(gap).alias("gap"), (-F.col(start)).alias("minus_start")))


def service_silence(records: DataFrame, catalog: DataFrame, slice_s: int = 3600) -> DataFrame:
    """Each known service's longest stretch without an event between the oldest and the newest event of all.

    A service's events are cut into hours. Each hour gives its first and last event and its longest gap, and hours
    are then joined up, so a busy service is spread over many tasks.
    """
    events = parsed_narrow(records, "event_time", "service").filter(F.col("event_time").isNotNull())
    events = events.select("service", F.unix_micros("event_time").alias("t"))
    services = catalog.select(F.col("service").alias("known")).distinct()
    own = events.join(broadcast_if_small(services, MAX_BROADCAST_SERVICES), F.col("service") == F.col("known"), "left_semi")
    own = own.withColumn("hour", F.floor(F.col("t") / (slice_s * 1_000_000)))
    previous = F.lag("t").over(Window.partitionBy("service", "hour").orderBy("t"))
    hours = own.withColumn("from", previous).withColumn("gap", F.col("t") - F.col("from")).groupBy("service", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"), _longest("from", "gap").alias("inner"))
    history = events.agg(F.min("t").alias("oldest"), F.max("t").alias("newest"))
    # One row, so joining it to every hour costs nothing.
    hours = hours.join(F.broadcast(history))
    hours = hours.withColumn("since", F.coalesce(F.lag("last").over(Window.partitionBy("service").orderBy("hour")), F.col("oldest")))
    hours = hours.withColumn("before", F.struct((F.col("first") - F.col("since")).alias("gap"), (-F.col("since")).alias("minus_start")))
    found = hours.groupBy(F.col("service").alias("of")).agg(
        F.sum("n").alias("records"), F.max("last").alias("last"), F.max(F.greatest("inner", "before")).alias("best"))
    rows = services.join(F.broadcast(history)).join(found, F.col("known") == F.col("of"), "left")
    since = F.coalesce(F.col("last"), F.col("oldest"))
    best = F.greatest(F.col("best"), F.struct((F.col("newest") - since).alias("gap"), (-since).alias("minus_start")))
    start = -F.col("silence.minus_start")
    return rows.withColumn("silence", best).select(
        F.col("known").alias("service"), F.coalesce("records", F.lit(0)).alias("records"), F.timestamp_micros("last").alias("last_event"),
        F.timestamp_micros(start).alias("silence_start"), F.timestamp_micros(start + F.col("silence.gap")).alias("silence_end"),
        F.floor(F.col("silence.gap") / 1_000_000).alias("silence_s"))
