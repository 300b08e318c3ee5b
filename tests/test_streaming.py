"""Streaming jobs on file streams built by the tests: running totals, late data,
re-delivery, restarts, fan-out and the live statistics."""

import os

from pyspark.sql import functions as F

from tests.builders import at, event
from windlog.sources.results import CountStores
from windlog.streaming import live_counts as LC
from windlog.streaming import live_stats as LS
from windlog.streaming.snapshots import SnapshotStore
from windlog.schemas import RAW_RECORD

NOW = {"availableNow": True}


def _land(spark, folder, batches, first_mtime=1_700_000_000, prefix="b", first_offset=0):
    """Write each batch of (seconds, service, level[, offset]) as one file, in arrival order."""
    offset = first_offset
    for i, batch in enumerate(batches):
        rows = []
        for item in batch:
            t, svc, lvl = item[:3]
            off = item[3] if len(item) > 3 else offset
            offset = max(offset, off + 1)
            rows.append((0, off, at(t), event(t, service=svc, level=lvl).encode()))
        df = spark.createDataFrame(rows, RAW_RECORD) if rows else spark.createDataFrame([], RAW_RECORD)
        path = f"{folder}/{prefix}{i:03d}"
        df.coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (first_mtime + i, first_mtime + i))


def _stream(spark, folder):
    return (spark.readStream.schema(RAW_RECORD).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


GOLDEN = [[(1, "a", "ERROR"), (5, "a", "ERROR"), (12, "b", "ERROR")], [(9, "a", "ERROR"), (10, "a", "ERROR")],
          [(45, "b", "ERROR")], [(2, "a", "ERROR")], [(3, "a", "ERROR"), (21, "a", "ERROR")],
          [(46, "b", "ERROR")], []]


def _seconds(ts):
    base = at(0)
    return int((ts - (base.replace(tzinfo=None) if ts.tzinfo is None else base)).total_seconds())


def _emitted(stores, col, index):
    return sorted((r.batch_id, _seconds(r.window_start), r.service, r[col])
                  for r in stores.read(col, index_name=index).collect())


def test_running_totals_and_late_data(spark, scratch):
    _land(spark, scratch + "/in", GOLDEN)
    stores = CountStores(spark, scratch + "/stores", block_size=1)
    s = LC.LiveSettings(trigger=NOW, state_partitions=2, drop_redelivered=False)
    LC.run_until_caught_up(spark, LC.start_live_job(_stream(spark, scratch + "/in"), stores, s))
    got = _emitted(stores, "error_count", "error-counts")
    errs = [(b, w, svc, n) for b, w, svc, n in got]
    emitted = {}
    for b, w, svc, n in errs:
        emitted.setdefault(b, []).append((w, svc, n))
    assert emitted[0] == [(0, "a", 2), (10, "b", 1)]
    assert emitted[1] == [(0, "a", 3), (10, "a", 1)]
    assert emitted[2] == [(40, "b", 1)]
    assert emitted[3] == [(0, "a", 4)]
    assert emitted[4] == [(20, "a", 1)]
    assert emitted[5] == [(40, "b", 2)]
    assert 6 not in emitted
    latest = {(r.window_start, r.service): r.error_count
              for r in LC.current_counts(stores.read("error_count", index_name="error-counts"),
                                         ["error_count"]).collect()}
    assert sorted(latest.values()) == [1, 1, 1, 2, 4]
    assert sum(n for _, _, _, n in errs) == 15


def test_redelivered_record_counts_once(spark, scratch):
    batches = [[(1, "a", "INFO", 0), (2, "a", "INFO", 1)], [(1, "a", "INFO", 0), (3, "a", "INFO", 2)]]
    _land(spark, scratch + "/in", batches)
    stores = CountStores(spark, scratch + "/stores", block_size=1)
    s = LC.LiveSettings(trigger=NOW, state_partitions=2)
    LC.run_until_caught_up(spark, LC.start_live_job(_stream(spark, scratch + "/in"), stores, s))
    cur = LC.current_counts(stores.read("request_count", index_name="request-counts"), ["request_count"]).collect()
    assert [r.request_count for r in cur] == [3]


def test_restart_resumes_without_double_count(spark, scratch):
    _land(spark, scratch + "/in", GOLDEN[:3])
    stores = CountStores(spark, scratch + "/stores", block_size=1)
    s = LC.LiveSettings(trigger=NOW, state_partitions=2)
    LC.run_until_caught_up(spark, LC.start_live_job(_stream(spark, scratch + "/in"), stores, s))
    first_run = stores.read("request_count", index_name="request-counts").agg(F.max("batch_id")).first()[0]
    _land(spark, scratch + "/in", GOLDEN[3:], first_mtime=1_700_000_100, prefix="c", first_offset=100)
    LC.run_until_caught_up(spark, LC.start_live_job(_stream(spark, scratch + "/in"), stores, s))
    latest = LC.current_counts(stores.read("request_count", index_name="request-counts"),
                               ["request_count"]).agg(F.sum("request_count")).first()[0]
    # 9 records reach the stream. Seven must count (each is less than 20 s older than the
    # newest record before it); those at 2 s, 3 s and 21 s may be dropped as late. Nothing
    # may count twice across the restart.
    assert 7 <= latest <= 9
    # The restart continues the batch ids of the checkpoint instead of starting again at 0.
    assert stores.read("request_count", index_name="request-counts").agg(F.max("batch_id")).first()[0] > first_run


def test_combined_shares_one_watermark(spark, scratch):
    batches = [[(100, "a", "INFO")], [(1, "a", "ERROR")], [(200, "a", "INFO")], [(2, "a", "ERROR")]]
    _land(spark, scratch + "/in", batches)
    stores = CountStores(spark, scratch + "/stores", block_size=1)
    s = LC.LiveSettings(trigger=NOW, state_partitions=2)
    LC.run_until_caught_up(spark, [LC.start_combined(_stream(spark, scratch + "/in"), stores, s=s)])
    cur = LC.current_counts(stores.read(["request_count", "error_count"]), ["request_count", "error_count"])
    rows = {_seconds(r.window_start): (r.request_count, r.error_count) for r in cur.collect()}
    assert rows[100] == (1, 0) and rows[200] == (1, 0)
    assert all(e <= q for q, e in rows.values())
    assert 0 not in rows or rows[0][1] <= rows[0][0]


def test_live_statistics_streams(spark, scratch):
    vals = [[(i, f"s{i % 3}", "ERROR" if i % 4 == 0 else "INFO") for i in range(b * 30, b * 30 + 30)]
            for b in range(3)]
    _land(spark, scratch + "/in", vals)
    snaps = SnapshotStore(spark, scratch + "/stats")
    LC.run_until_caught_up(spark, [LS.start_running_stats(_stream(spark, scratch + "/in"), snaps,
                                                          scratch + "/ck1", trigger=NOW)])
    counts = {(r.service, r.level): r.event_count for r in snaps.latest().collect()}
    assert sum(counts.values()) == 90
    rate = SnapshotStore(spark, scratch + "/rate")
    LC.run_until_caught_up(spark, [LS.start_error_rate_alarm(_stream(spark, scratch + "/in"), rate,
                                                             scratch + "/ck2", trigger=NOW)])
    r = rate.latest().first()
    assert (r.total, r.errors, r.error_rate, r.alarm) == (90, 23, 25.6, True)
    feed = SnapshotStore(spark, scratch + "/feed")
    LC.run_until_caught_up(spark, [LS.start_recent_feed(_stream(spark, scratch + "/in"), feed,
                                                        scratch + "/ck3", trigger=NOW)])
    rows = feed.latest().orderBy("rank").collect()
    assert [x.offset for x in rows] == list(range(89, 39, -1))


def test_empty_batch_writes_nothing(spark, scratch):
    stores = CountStores(spark, scratch + "/stores", block_size=1)
    sink = LC.store_sink(stores, "error-counts")
    empty = spark.createDataFrame([], "window_start timestamp, window_end timestamp, service string, "
                                      "error_count long")
    sink(empty, 0)
    assert stores.read("error_count").count() == 0
    assert not os.path.exists(scratch + "/stores")


def test_job_ends_when_either_query_ends(spark, scratch):
    _land(spark, scratch + "/in", GOLDEN[:2])
    stores = CountStores(spark, scratch + "/stores", block_size=1)
    s = LC.LiveSettings(trigger={"processingTime": "1 second"}, state_partitions=2)
    queries = LC.start_live_job(_stream(spark, scratch + "/in"), stores, s)
    queries[0].processAllAvailable()
    queries[0].stop()
    LC.await_live_job(spark, queries, timeout_s=60)
    assert not any(q.isActive for q in queries)
