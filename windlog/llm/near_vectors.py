"""Near-copies among embeddings: random-hyperplane sign codes in several tables, exact cosines, components.

A vector is posted in every table under its label and sign code. Postings that are alone in their bucket are
dropped before any vector moves. The others meet bucket by bucket; a bucket of many vectors is cut into blocks,
and each pair of blocks is a piece of work of bounded size. A pair that shares several buckets is counted only in the first of
them, so no list of pairs is ever kept: a bucket gives the number of links of each vector and the few links that
hold its components together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from windlog.llm.blocks import Forest, block_pairs, runs
from windlog.llm.components import connected_components
from windlog.llm.staging import staged

#: At a cosine of 0.93 two codes of 15 bits are equal with a probability of 0.15, and some table finds the pair
#: with one of 0.9996. A closer pair is missed far less often.
BITS, TABLES = 15, 48
BLOCK = 1024


def _unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one in double precision, and the rows they stand in; unusable vectors are left out."""
    rows = [None if v is None else np.array(v, float) for v in vectors.to_pylist()]
    dim = max((len(v) for v in rows if v is not None), default=0)
    good = [i for i, v in enumerate(rows) if v is not None and len(v) == dim and np.isfinite(v).all() and v.any()]
    matrix = np.array([rows[i] for i in good]).reshape(len(good), dim)
    matrix = matrix / np.abs(matrix).max(axis=1, initial=0, keepdims=True) if len(good) else matrix
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), np.array(good, np.int64)


def _coder(bits: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([0 if n is None else n for n in pa.compute.list_value_length(batch.column("vector")).to_pylist()])
            for dim in np.unique(sizes[sizes > 0]):
                own = batch.filter(pa.array(sizes == dim))
                matrix, good = _unit_rows(own.column("vector"))
                planes = np.random.default_rng(int(dim)).standard_normal((int(dim), tables * bits))
                signs = (matrix @ planes > 0).reshape(len(good), tables, bits)
                codes = (signs @ (1 << np.arange(bits))).astype(np.int32)
                own = own.take(pa.array(good))
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(good) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                         for x in (codes, matrix)]
                yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("label"), *lists], ["vec_id", "label", "codes", "unit"])
    return code


def _linker(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside each run of rows with an equal ``work`` value; rows arrive sorted by it."""
    def links_of(rows: pa.Table) -> pa.RecordBatch:
        ids, table = rows.column("vec_id").to_numpy(), rows.column("table")[0].as_py()
        block, pair = rows.column("block").to_numpy(), rows.column("pair")[0].as_py()
        unit = np.vstack(rows.column("unit").to_numpy())
        codes = np.vstack(rows.column("codes").to_numpy())
        left, right = np.flatnonzero(block == pair["i"]), np.flatnonzero(block == pair["j"])
        a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
        a, b = left[a], right[b]
        if pair["i"] == pair["j"]:
            a, b = a[a < b], b[a < b]
        first = (codes[a] == codes[b]).argmax(axis=1) == table if len(a) else np.zeros(0, bool)
        a, b = a[first], b[first]
        counts = np.bincount(np.concatenate([a, b]), minlength=len(ids))
        some = np.flatnonzero(counts)
        sets = Forest(len(ids))
        forest = np.array([link for link in zip(a.tolist(), b.tolist(), strict=True) if sets.join(*link)], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([ids[some], ids[forest[:, 0]]])),
            pa.array(np.concatenate([ids[some], ids[forest[:, 1]]])),
            pa.array(np.concatenate([counts[some], np.zeros(len(forest), np.int64)]))], ["a", "b", "n"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(links_of, runs(batches, "work"))
    return link


def near_vectors(vectors: DataFrame, cosine: float = 0.93, bits: int = BITS, tables: int = TABLES) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Reads ``vec_id`` (a whole number), ``label`` and ``vector``; other columns are ignored. Returns one row for
    each input row: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable,
    itself included) and kept (whether that is its own). Vectors that are null, empty, zero or hold a null or a
    value that is not finite, and vectors without a label or an id, are linked with nothing. Vectors of
    different length are never linked. Rows that repeat a vec_id count as one vector in components; each adds
    its links. An empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("vector").cast("array<double>").alias("vector"))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    coded = staged(usable.mapInArrow(
        _coder(bits, tables), "vec_id long, label string, codes array<int>, unit array<double>"), "codes")
    bucket = F.xxhash64("label", F.size("unit"), "table", "code")
    posts = coded.select("vec_id", "label", "unit", F.posexplode("codes").alias("table", "code")).select(
        "vec_id", "table", bucket.alias("bucket"))
    work = block_pairs(posts, "bucket", "vec_id", BLOCK).withColumnRenamed("vec_id", "id")
    rows = coded.join(work, F.col("vec_id") == F.col("id")).select("vec_id", "table", "block", "pair", "work", "codes", "unit")
    links = staged(rows.repartition("work").sortWithinPartitions("work").mapInArrow(
        _linker(cosine), "a long, b long, n long"), "vector-links")
    counts = links.where("n > 0").groupBy(F.col("a").alias("of")).agg(F.sum("n").alias("n_links"))
    found = connected_components(links.where("n = 0"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("of"), "left") \
        .join(found, F.col("vec_id") == F.col("node"), "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all embeddings of a label, at a cosine of 0.93 or more."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return near_vectors(table.withColumnRenamed("embedding", "vector"))
