"""Day files of count revisions: compaction, later revisions, runs that fail midway."""

import datetime as dt

import pytest

from tests.conftest import data_root
from tests.frames import diff, spark_rows
from windlog.plans import stores as plan
from windlog.schemas import LATEST_COUNT
from windlog.sources.daystore import DayStore

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _rows(spark, *rows):
    """Revisions from (hours after the first day's start, service, count, batch)."""
    return spark.createDataFrame([("errors", "error-counts", DAY + dt.timedelta(hours=h), DAY + dt.timedelta(hours=h, seconds=10), s, n, b)
                                  for h, s, n, b in rows], LATEST_COUNT)


def _held(store):
    day = DAY.replace(tzinfo=None)
    return sorted(((r.window_start - day).total_seconds() / 3600, r.service or "", r["count"], r.batch_id) for r in store.read().collect())


@pytest.fixture()
def store(spark, scratch):
    store = DayStore(spark, scratch + "/counts")
    assert store.read().count() == 0 and store.compact() == 0
    store.append(_rows(spark, (1, "a", 1, 0), (1, "a", 2, 1), (1, None, 5, 1), (1, None, 5, 1), (30, "a", 1, 2), (30, "a", 3, 3)))
    return store


def test_closed_days_keep_the_latest_revision(spark, store):
    other = {r.file_set for r in store.manifest().filter("day = '2024-05-02'").collect()}
    assert store.compact() == 1
    compacted = [(1, "", 5, 1), (1, "a", 2, 1), (30, "a", 1, 2), (30, "a", 3, 3)]
    assert _held(store) == compacted
    assert {r.file_set for r in store.manifest().filter("day = '2024-05-02'").collect()} == other
    version = store.version()
    assert store.compact() == 0 and store.version() == version and _held(store) == compacted


def test_a_later_revision_of_a_compacted_day_takes_effect(spark, store):
    store.compact()
    store.append(_rows(spark, (1, "a", 9, 7)))
    assert {(r.service, r["count"]) for r in plan.latest_counts(store.read()).collect() if r.window_start.day == 1} == {(None, 5), ("a", 9)}
    assert store.compact() == 1
    assert _held(store)[:2] == [(1, "", 5, 1), (1, "a", 9, 7)]


def test_a_run_that_fails_before_the_manifest_changes_nothing(spark, store, monkeypatch):
    before = _held(store)

    def fail(*_):
        raise OSError("lost")
    monkeypatch.setattr(DayStore, "_publish", fail)
    with pytest.raises(OSError):
        store.compact()
    with pytest.raises(OSError):
        store.append(_rows(spark, (2, "b", 1, 9)))
    monkeypatch.undo()
    assert _held(store) == before
    assert store.compact() == 1 and len(_held(store)) == 4


def test_latest_counts_are_the_same_after_compaction(spark, scratch):
    tables = data_root() + "/sf0.001"
    store = DayStore(spark, scratch + "/counts")
    revisions = plan._all_revisions(spark, tables)
    store.append(revisions)
    before = spark_rows(plan.latest_counts(revisions))
    assert store.compact() > 0
    assert store.read().count() < revisions.count()
    assert diff(spark_rows(plan.latest_counts(store.read())), before) is None
