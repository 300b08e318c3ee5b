"""Result stores: batch replacement, empty stores, generations, keyed upserts, prefixes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from windlog.operators import revisions as R
from windlog.sources.results import CountStores, LatestTable

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _docs(spark, rows, index="error-counts"):
    # Made-up revisions: (batch_id, seconds, service, count).
    return spark.createDataFrame(
        [(index, b, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 10), svc, n) for b, s, svc, n in rows],
        "index_name string, batch_id long, window_start timestamp, window_end timestamp, service string, "
        "error_count long")


def test_missing_store_reads_empty_and_typed(spark, scratch):
    df = CountStores(spark, scratch + "/nothing").read("error_count")
    assert df.count() == 0
    assert dict(df.dtypes) == {"index_name": "string", "batch_id": "bigint", "window_start": "timestamp",
                               "window_end": "timestamp", "service": "string", "error_count": "bigint"}


def test_retried_batch_replaces_its_rows(spark, scratch):
    for block in (1, 1000):
        stores = CountStores(spark, f"{scratch}/s{block}", block_size=block)
        docs = _docs(spark, [(0, 0, "a", 1), (0, 0, "a", 1), (1, 0, "a", 2), (1, 10, None, 1), (2, 0, "a", 3)])
        stores.write_batches(docs)
        assert stores.read("error_count").count() == 4
        stores.write_batches(_docs(spark, [(1, 0, "a", 5)]))
        rows = sorted((r.batch_id, r.error_count) for r in stores.read("error_count").collect())
        assert rows == [(0, 1), (1, 5), (2, 3)]


def test_reset_starts_an_empty_generation(spark, scratch):
    stores = CountStores(spark, scratch + "/s")
    assert stores.reset() == 0
    stores.write_batches(_docs(spark, [(0, 0, "a", 1)]))
    old_ckpt = stores.checkpoint_dir("error_counts")
    assert stores.reset() == 1
    assert stores.read("error_count").count() == 0
    assert stores.checkpoint_dir("error_counts") != old_ckpt
    stores.write_batches(_docs(spark, [(0, 0, "b", 7)]))
    assert [r.service for r in stores.read("error_count").collect()] == ["b"]


def test_prefix_union_keeps_duplicates(spark):
    docs = _docs(spark, [(0, 0, "a", 1), (0, 0, "a", 1)]).unionByName(
        _docs(spark, [(0, 0, "a", 1)], index="error-counts-restore")).unionByName(
        _docs(spark, [(0, 0, "a", 1)], index="Error-counts"))
    assert R.stores_with_prefix(docs, "error-counts").count() == 3


def _latest_rows(spark, rows):
    return spark.createDataFrame(
        [("errors", "error-counts", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 10), svc, n, b)
         for b, s, svc, n in rows],
        "series string, index_name string, window_start timestamp, window_end timestamp, service string, "
        "count long, batch_id long")


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    early = _latest_rows(spark, [(1, 0, "a", 2), (1, 10, None, 1)])
    late = _latest_rows(spark, [(3, 0, "a", 5), (2, 10, None, 4)])
    t1 = LatestTable(spark, scratch + "/t1")
    t1.merge(early)
    t1.merge(late)
    t1.merge(early)
    t2 = LatestTable(spark, scratch + "/t2")
    t2.merge(late)
    t2.merge(early)
    a = sorted((r.service or "", r["count"], r.batch_id) for r in t1.read().collect())
    b = sorted((r.service or "", r["count"], r.batch_id) for r in t2.read().collect())
    assert a == b == [("", 4, 2), ("a", 5, 3)]


def test_upsert_stream_takes_empty_and_repeated_batches(spark, scratch):
    from windlog.streaming.live_counts import start_latest_counts
    batches = [_latest_rows(spark, []), _latest_rows(spark, [(3, 0, "a", 5)]), _latest_rows(spark, [(1, 0, "a", 2), (1, 10, None, 1)])]
    table = LatestTable(spark, scratch + "/latest")
    for batch in [*batches, batches[1]]:
        batch.coalesce(1).write.mode("append").parquet(scratch + "/revisions")
        stream = spark.readStream.schema(batch.schema).parquet(scratch + "/revisions")
        start_latest_counts(stream, table, scratch + "/checkpoint", {"availableNow": True}).awaitTermination()
    assert sorted((r.service or "", r["count"], r.batch_id) for r in table.read().collect()) == [("", 1, 1), ("a", 5, 3)]
    empty = LatestTable(spark, scratch + "/empty")
    empty.merge(batches[0])
    empty.merge(batches[1])
    assert empty.read().count() == 1


def test_live_job_goes_on_after_a_rebuild(spark, scratch):
    from windlog.plans.stores import rebuild_stores
    from windlog.streaming import live_counts as LC
    from tests.builders import event, records
    seconds = [1, 2, 11, 12, 13, 14, 21]
    values = [event(t, level="ERROR" if t % 2 else "INFO") for t in seconds]
    records(spark, values[:4]).coalesce(1).write.parquet(scratch + "/topic")
    stores = CountStores(spark, scratch + "/stores", block_size=1)
    rebuild_stores(spark.read.parquet(scratch + "/topic"), stores)
    records(spark, values[4:], start_offset=4).coalesce(1).write.mode("append").parquet(scratch + "/topic")
    for _ in range(2):  # the second run finds nothing new
        stream = spark.readStream.schema(records(spark, []).schema).parquet(scratch + "/topic")
        LC.run_until_caught_up(spark, LC.start_live_job(stream, stores, LC.LiveSettings(trigger={"availableNow": True}, state_partitions=2)))
    for column, index, expected in (("request_count", "request-counts", [2, 4, 1]), ("error_count", "error-counts", [1, 2, 1])):
        current = LC.current_counts(stores.read(column, index_name=index), [column]).orderBy("window_start")
        assert [r[column] for r in current.collect()] == expected


def test_another_block_size_is_refused(spark, scratch):
    CountStores(spark, scratch + "/s", block_size=1).write_batches(_docs(spark, [(0, 0, "a", 1)]))
    with pytest.raises(ValueError, match="blocks of 1 batches"):
        CountStores(spark, scratch + "/s").write_batches(_docs(spark, [(1, 0, "a", 1)]))


def test_reset_of_a_store_with_only_a_checkpoint(spark, scratch):
    stores = CountStores(spark, scratch + "/s")
    old = stores.checkpoint_dir("error_counts")
    os.makedirs(old)
    assert stores.reset() == 1 and stores.checkpoint_dir("error_counts") != old


def test_scan_of_a_missing_store(spark, scratch):
    from windlog.plans.stores import result_scan
    from windlog.schemas import ERROR_COUNT_DOC
    rows = result_scan(spark, scratch)
    assert rows.schema == ERROR_COUNT_DOC and rows.count() == 0


def test_reconciliation_law(spark, sf001):
    from windlog.plans.stores import count_reconciliation
    df = count_reconciliation(spark, sf001)
    assert df.filter(F.col("latest_count") > F.col("revision_sum")).count() == 0
    assert df.groupBy("window_start", "service").count().filter("count > 1").count() == 0
