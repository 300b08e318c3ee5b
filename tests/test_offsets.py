"""Runs of received offsets, and records counted once however they are delivered, against plain sets of offsets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import at, event, records
from windlog.operators import offsets
from windlog.schemas import RAW_RECORD
from windlog.streaming.deliveries import current_ledger, each_once
from windlog.streaming.snapshots import SnapshotStore


def _expected(deliveries):
    """Runs of one partition from a list of (offset, seconds)."""
    counts, times, out = Counter(o for o, _ in deliveries), {}, []
    for o, t in deliveries:
        times.setdefault(o, []).append(t)
    for o in sorted(counts):
        if out and out[-1][1] == o - 1:
            first, _, n, lo, hi = out[-1]
            out[-1] = (first, o, n + counts[o], min([lo, *times[o]]), max([hi, *times[o]]))
        else:
            out.append((o, o, counts[o], min(times[o]), max(times[o])))
    return out


def _frame(spark, rows):
    return spark.createDataFrame([(p, o, at(t), b"x") for p, o, t in rows], RAW_RECORD)


def _runs(df):
    return sorted((r.partition, r.first_offset, r.last_offset, r.deliveries, (r.first_arrival - at(0).replace(tzinfo=None)).total_seconds(),
                   (r.last_arrival - at(0).replace(tzinfo=None)).total_seconds()) for r in df.collect())


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 7)


def test_runs_merge_in_any_order(spark, small_blocks):
    rng = random.Random(3)
    batches = [[(p, rng.randrange(60), rng.randrange(1000)) for p in (0, 1, 1) for _ in range(12)] for _ in range(3)]
    everything = [r for b in batches for r in b]
    expected = sorted((p, *run) for p in (0, 1) for run in _expected([(o, t) for q, o, t in everything if q == p]))
    assert len(expected) > 4
    runs = [offsets.offset_runs(_frame(spark, b)) for b in batches]
    assert _runs(offsets.merge_runs(runs[2], offsets.merge_runs(runs[0], runs[1]))) == expected
    assert _runs(offsets.offset_runs(_frame(spark, everything))) == expected
    for row in offsets.ledger(runs[0]).collect():
        assert row.deliveries - row.repeated == row.last_offset - row.first_offset + 1


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_unseen_records(spark, small_blocks, monkeypatch, broadcast):
    monkeypatch.setattr(offsets, "MAX_BROADCAST_RUNS", broadcast)
    known = [(0, o, o) for o in (1, 2, 3, 9, 10, 20)] + [(1, o, o) for o in range(30)]
    new = [(0, o, o) for o in range(25)] + [(0, 4, 4), (1, 29, 1), (1, 30, 1), (2, 1, 1)]
    got = offsets.unseen(_frame(spark, new), offsets.offset_runs(_frame(spark, known)))
    assert sorted((r.partition, r.offset) for r in got.collect()) == sorted(
        {(p, o) for p, o, _ in new} - {(p, o) for p, o, _ in known})


def test_offsets_of_a_task_stay_bounded(spark, small_blocks, monkeypatch):
    """More offsets are dealt to more tasks, whatever number of shuffle partitions the session has."""
    monkeypatch.setattr(offsets, "TASK_OFFSETS", 14)
    frame = _frame(spark, [(0, o, o) for o in range(700)])
    runs = offsets.block_runs(frame)
    assert runs.rdd.getNumPartitions() == 50
    assert _runs(offsets.merge_runs(runs)) == [(0, 0, 699, 700, 0, 699)]


def test_tasks_with_offsets_are_not_joined_up(spark, small_blocks, monkeypatch):
    """Also when the session's shuffle partitions would do, small ones are left apart."""
    monkeypatch.setattr(offsets, "TASK_OFFSETS", 234)
    runs = offsets.block_runs(_frame(spark, [(0, o, o) for o in range(700)]))
    assert runs.rdd.getNumPartitions() == 3
    assert _runs(offsets.merge_runs(runs)) == [(0, 0, 699, 700, 0, 699)]


def test_late_partition_and_repeated_batch_count_once(spark, scratch):
    """A partition that arrives long after the others loses nothing; a batch that comes again adds nothing."""
    received, seen = SnapshotStore(spark, scratch + "/offsets"), {}
    step = each_once(received, lambda fresh, n: seen.__setitem__(n, fresh.count()))
    early, late = records(spark, [event(k) for k in range(20)]), records(spark, [event(k) for k in range(9)], partition=1)
    step(early.unionByName(early.limit(5)), 0)
    step(early, 1)
    step(early, 1)
    step(late.unionByName(early), 2)
    assert seen == {0: 20, 1: 0, 2: 9}
    rows = current_ledger(received).orderBy("partition").collect()
    assert [(r.first_offset, r.last_offset, r.missing_before) for r in rows] == [(0, 19, 0), (0, 8, 0)]
    assert received.latest().count() == 2  # state stays at one row for each partition


def test_lost_messages_show_as_gap(spark):
    rows = offsets.ledger(offsets.offset_runs(records(spark, ["a"] * 10).filter(~F.col("offset").isin(4, 5)))).orderBy("first_offset").collect()
    assert [(r.first_offset, r.last_offset, r.missing_before) for r in rows] == [(0, 3, 0), (6, 9, 2)]
