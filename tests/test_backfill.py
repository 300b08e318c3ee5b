"""Corrections after an outage: appended once, and nothing else in the stores changes."""

import datetime as dt

from tests.builders import BASE, at, event, records
from windlog.plans.stores import correct_stores, latest_counts
from windlog.sources.results import CountStores
from pyspark.sql import functions as F


def test_corrections_are_appended_once(spark, scratch):
    stores = CountStores(spark, scratch + "/stores")
    # The live job missed the second error of the first window, and the whole second window.
    rows = [(4, at(0), at(10), "a", 1, "error-counts"), (3, at(0), at(10), "a", 7, "error-counts"), (4, at(0), at(10), "a", 2, "request-counts")]
    kept = spark.createDataFrame(rows, "batch_id long, window_start timestamp, window_end timestamp, service string, n long, index_name string")
    stores.write_batches(kept.select("batch_id", "window_start", "window_end", "service", "index_name",
                                     F.when(F.col("index_name") == "error-counts", F.col("n")).alias("error_count"),
                                     F.when(F.col("index_name") == "request-counts", F.col("n")).alias("request_count")))
    before = {tuple(r) for r in stores.read(["error_count", "request_count"]).collect()}
    logs = records(spark, [event(1, level="ERROR"), event(2, level="ERROR"), event(11), event(12, service=None), "broken", event(300)],
                   arrival=lambda i: at(5000) if i == 5 else at(100 + i))
    outage = BASE + dt.timedelta(seconds=101), BASE + dt.timedelta(seconds=200)
    got = {(r.series, r.window_start, r.service): (r["count"], r.stored_count) for r in correct_stores(logs, stores, *outage).collect()}
    first, second = (at(s).replace(tzinfo=None) for s in (0, 10))
    assert got == {("errors", first, "a"): (2, 1), ("requests", second, "a"): (1, None), ("requests", second, None): (1, None)}
    after = {tuple(r) for r in stores.read(["error_count", "request_count"]).collect()}
    assert before < after and len(after) == len(before) + 3
    assert correct_stores(logs, stores, *outage).count() == 0
    current = latest_counts(stores.read("error_count", index_name="error-counts").select(
        F.lit("errors").alias("series"), "index_name", "window_start", "window_end", "service", F.col("error_count").alias("count"), "batch_id"))
    assert [r["count"] for r in current.collect()] == [2]
