"""Removal of long passages that occur more than once, within a document or across documents.

A passage of ``LENGTH`` bytes is removed wherever it starts again anywhere else. To compare only what can be equal,
every such window has an anchor: of the strings of a given length in it, the first of those with the lowest hash.
Equal windows have equal anchors in the same place. Neighbouring windows with one anchor form a run.

- An anchor that occurs once ends the search for its run.
- If all runs of an anchor are equal, all their bytes are repeated.
- Otherwise runs that have an equal are repeated, and one run of each kind goes on to the next pass, where anchors are
  longer. In the last pass each window is its own anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from windlog.llm.staging import discard, documents_of, staged
from windlog.llm.words import TextSlice, slices

LENGTH = 200
#: Bytes of an anchor in each pass.
ANCHORS = (48, 160, LENGTH)


def anchored_runs(part: TextSlice, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows, hash of the anchor, hash of the run."""
    count = len(part.data) - LENGTH + 1
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))[:max(count, 0)]
    inside = np.flatnonzero(np.arange(len(text)) + LENGTH <= part.offsets[text + 1])
    if not len(inside):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = part.strings(gram)
    # The hash's upper half, then the place: the minimum is the first of the lowest.
    lowest, width = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= LENGTH - gram + 1:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    back = LENGTH - gram + 1 - width
    anchor = (np.minimum(lowest[:count], lowest[back:back + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, (anchor[inside[1:]] != anchor[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]]))
    first = inside[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(inside)))
    return text[first], first, windows, grams[anchor[first]], part.hashes(first, first + windows + LENGTH - 1)


def _covered(part: TextSlice, runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes in the listed windows of each text, as a mask, and where each stretch of them begins."""
    own = runs.slice(part.first, len(part))
    listed = own.flatten()
    start = np.repeat(part.offsets[:-1], pc.fill_null(pc.list_value_length(own), 0)) + listed.field("start").to_numpy()
    change = np.zeros(len(part.data) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + listed.field("windows").to_numpy() + LENGTH - 1, -1)
    inside = np.cumsum(change[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = part.offsets[:-1][np.diff(part.offsets) > 0]
    begins[edges] = inside[edges]
    return inside, np.flatnonzero(begins)


def _finder(gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds runs in whole texts or, where a column ``runs`` lists windows, in the stretches that these cover."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                looked, begins = part, part.offsets[:-1]
                if "runs" in batch.schema.names:
                    inside, begins = _covered(part, batch.column("runs"))
                    before = np.append(0, np.cumsum(inside))
                    looked = TextSlice(0, part.data[inside], np.append(before[begins], before[-1]))
                stretch, first, windows, anchor, run = anchored_runs(looked, gram)
                start = first - looked.offsets[stretch] + begins[stretch]
                text = np.searchsorted(part.offsets, start, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.first, len(part)).take(pa.array(text)), pa.array((start - part.offsets[text]).astype(np.int64)),
                    pa.array(windows.astype(np.int64)), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64))],
                    ["doc_id", "start", "windows", "anchor", "run"])
    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            gone, begins = _covered(part, batch.column("spans"))
            n_bytes, n_removed = np.diff(part.offsets), part.sums(gone)
            n_spans = np.bincount(np.searchsorted(part.offsets, begins, "right") - 1, minlength=len(part))
            ends = np.append(0, np.cumsum(n_bytes - n_removed)).astype(np.int64)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(part.data[~gone])])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(part.first, len(part)), pa.array(n_bytes), pa.array(n_removed), pa.array(n_spans),
                kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _listed(runs: DataFrame, name: str) -> DataFrame:
    """The runs of each document as one list, at most one for each of its bytes."""
    return runs.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "windows")).alias(name))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents without the passages of ``LENGTH`` bytes that start more than once in the whole table.

    Reads ``doc_id`` (unique whole numbers) and ``text``, taken as UTF-8 bytes; other columns are ignored. Passages
    never reach across documents; overlapping ones are removed together, and all are judged on the input. Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the remaining bytes, which may begin or
    end inside a character. A null text counts as empty; texts shorter than a passage stay as they are. Rows without a
    doc_id are returned whole. An empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    place, found = ["doc_id", "start", "windows"], []
    texts, read = documents.where("doc_id IS NOT NULL"), []
    for gram in ANCHORS:
        runs = texts.mapInArrow(_finder(gram), "doc_id long, start long, windows long, anchor long, run long")
        if gram == LENGTH:  # every window is its own anchor
            runs = staged(runs.select("doc_id", "start", "anchor"), "windows")
            discard(*read)
            again = runs.groupBy(F.col("anchor").alias("of")).count().where("count > 1").select("of")
            found.append(staged(runs.join(again, F.col("anchor") == F.col("of")).select("doc_id", "start", F.lit(1).cast("long").alias("windows")), "repeated"))
            discard(runs)
            break
        runs = staged(runs, "runs")
        discard(*read)
        again = runs.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("n"), (F.min("run") == F.max("run")).alias("equal")).where("n > 1")
        again = staged(runs.join(again, F.col("anchor") == F.col("of")).select(*place, "run", "equal"), "repeated-runs")
        discard(runs)
        found.append(staged(again.where("equal").select(place), "repeated"))
        # One run of each kind, chosen by its place; a kind that occurs twice is repeated as a whole.
        mixed = again.where("NOT equal")
        kinds = mixed.groupBy(F.col("run").alias("of")).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc"))
        mixed = staged(mixed.join(kinds, F.col("run") == F.col("of")).select(*place, "run", "n", "doc"), "mixed-runs")
        discard(again)
        found.append(staged(mixed.where("n > 1").select(place), "repeated"))
        chosen = mixed.where("doc_id = doc").groupBy("doc_id", "run", "windows").agg(F.min("start").alias("start"))
        texts, read = documents.join(_listed(chosen, "runs"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "runs"), [mixed]
    spans = _listed(reduce(DataFrame.unionByName, found), "spans")
    return documents.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages: sizes, and a digest of the bytes that stay."""
    return remove_repeats(documents_of(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
