"""Sorted arrays in the shared folder, which workers map into memory instead of loading them.

A table of 64-bit keys with a few numbers each is written as plain arrays, one file for each column and partition.
A worker maps the files and searches them, so it holds only the pages that it touches, however long the table is.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from windlog.llm.staging import clean_shuffles
from windlog.session import CHECKPOINT_CONF, new_run_dir

#: Keys that a task holds before it adds up equal ones and hands them on.
HELD = 1 << 22
_ROWS = 1 << 17


@dataclass(frozen=True)
class SortedArrays:
    """Where the arrays lie. ``shards`` gives each partition's file name, first key and number of keys, in key order."""

    folder: str
    columns: tuple[str, ...]
    shards: tuple[tuple[str, int, int], ...]

    @cached_property
    def _mapped(self) -> list[list[np.ndarray]]:
        return [[np.memmap(f"{self.folder}/{name}-{column}", np.int64, "r") for column in ("key", *self.columns)]
                for name, _, _ in self.shards]

    @cached_property
    def size(self) -> int:
        return sum(rows for _, _, rows in self.shards)

    def look_up(self, keys: np.ndarray) -> list[np.ndarray]:
        """The place of each key in the whole table, -1 if it is absent, then its columns, 0 if it is absent."""
        wanted, back = np.unique(keys, return_inverse=True)
        out = [np.full(len(wanted), -1), *(np.zeros(len(wanted), np.int64) for _ in self.columns)]
        cuts = np.append(np.searchsorted(wanted, np.array([first for _, first, _ in self.shards], np.int64)), len(wanted))
        before = np.cumsum([0, *(rows for _, _, rows in self.shards)])
        for k in np.flatnonzero(np.diff(cuts)):
            own, (table, *columns) = slice(cuts[k], cuts[k + 1]), self._mapped[k]
            at = np.minimum(np.searchsorted(table, wanted[own]), len(table) - 1)
            hit = table[at] == wanted[own]
            out[0][own] = np.where(hit, at + before[k], -1)
            for values, column in zip(out[1:], columns, strict=True):
                values[own] = np.where(hit, column[at], 0)
        return [values[back] for values in out]


def sorted_arrays(table: DataFrame, purpose: str) -> SortedArrays:
    """Write ``table`` (``key`` and other columns, all long, no key twice) as arrays sorted by key.

    The folder of ``spark.checkpoint.dir`` must be one that workers can open as files. Every attempt at a task writes
    files of its own, and only those of finished tasks are used, so lost executors do no harm.
    """
    spark, columns = table.sparkSession, table.columns
    place = urlparse(new_run_dir(spark, purpose))
    if place.scheme not in ("", "file"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder that workers can open as files, not {place.scheme}")
    folder = place.path

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first, rows = TaskContext.get(), None, 0
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        os.makedirs(folder, exist_ok=True)
        files = [open(f"{folder}/{name}-{column}", "wb") for column in columns]
        for batch in batches:
            for file, column in zip(files, batch.columns, strict=True):
                column.to_numpy().tofile(file)
            first = batch.column(0)[0].as_py() if first is None and len(batch) else first
            rows += len(batch)
        for file in files:
            file.close()
        if rows:
            yield pa.RecordBatch.from_pydict({"name": [name], "first": [first], "rows": [rows]})

    with clean_shuffles(spark):
        shards = table.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, "name string, first long, rows long").collect()
    return SortedArrays(folder, tuple(columns[1:]), tuple(sorted(map(tuple, shards), key=lambda s: s[1])))


def tallied(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Columns ``key`` and ``n`` (how often it came), each key once for every ``HELD`` keys of the task.

    Parts may hold a mark for each key as well; the column ``mark`` has that of one of its occurrences.
    """
    held, size = [], 0

    def added() -> Iterator[pa.RecordBatch]:
        keys, *marks = map(np.concatenate, zip(*held, strict=True))
        if marks:
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = {"key": keys, "n": counts, "mark": marks[0][first]}
        else:
            columns = dict(zip(("key", "n"), np.unique(keys, return_counts=True), strict=True))
        for row in range(0, len(columns["key"]), _ROWS):
            yield pa.RecordBatch.from_pydict({name: values[row:row + _ROWS] for name, values in columns.items()})

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > HELD:
            yield from added()
            held, size = [], 0
    if held:
        yield from added()
