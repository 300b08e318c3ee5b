"""Near-copies among documents, by an inverted join of MinHash signature coordinates.

Every document becomes a set of word shingles and a signature of coordinates, each the minimum of one hash over
the set. A document is posted under each of its (coordinate, value) pairs, and two documents collide once for
each posting list they share. Only pairs that may reach the match threshold are looked at:

- prefix: a pair with at least as many collisions as ``fewest_matches`` gives shares one of the rarest lists of both, so each document
  keeps as many of its rarest lists as make that sure, and one with too few shared lists is left out at once;
- skip: the longer lists are never merged; their collisions are counted by comparing two signatures.

Retained pairs are confirmed on the full shingle sets. Documents with equal sets are one node throughout. In a
list, nodes are first compared with the one node that shares most. Nodes whose lists still hold different components
then meet in blocks, inside a task, which returns only the links that join components. No list of pairs is made that
grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from windlog.llm.blocks import Forest, block_pairs, runs
from windlog.llm.components import connected_components
from windlog.llm.staging import documents_of, staged
from windlog.llm.words import TextSlice, distinct_within, mix, slices, windows

COORDINATES = 48
#: Highest chance that a pair just at the threshold is missed, since too few of its coordinates are equal.
MISSED = 1 / 30_000
#: Nodes in a block of a cluster.
BLOCK = 256

_SEEDS = np.random.default_rng(48).integers(1, 1 << 63, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fewest_matches(percent: int) -> int:
    """Fewest equal coordinates of a retained pair: 30 at a similarity of 0.85, where about 41 of 48 are equal, and 26 at 0.80."""
    p, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if missed > MISSED:
            return max(1, matches)
    return COORDINATES


def shingle_sets(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the texts, as hashes in order of texts, and how many each text has.

    Words are lower-cased in A-Z. A text of fewer than ``width`` words has its whole sequence as one shingle; a
    text without words has none.
    """
    hashes = part.hashes(*part.spans, fold=True)
    shingles, at = windows(part, hashes, width)
    texts = part.text_of_word[at]
    n_words = np.diff(part.first_word)
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        whole = [mix(np.array([sum((i + 2) * int(h) for i, h in enumerate(hashes[part.first_word[t]:part.first_word[t + 1]]))
                               % (1 << 64)], np.uint64))[0] for t in short]
        texts, shingles = np.append(texts, short), np.append(shingles, np.array(whole, np.uint64))
        order = np.argsort(texts, kind="stable")
        texts, shingles = texts[order], shingles[order]
    first = distinct_within(texts, shingles)
    return shingles[first], np.bincount(texts[first], minlength=len(part))


def _signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of coordinates for each text that has shingles."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), COORDINATES), np.int32)
    for k in range(COORDINATES if len(starts) else 0):
        values = ((shingles ^ _SEEDS[0, k]) * _SEEDS[1, k]) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(values, starts).astype(np.uint32).view(np.int32)
    return out


def _sketcher(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                shingles, counts = shingle_sets(part, width)
                has = counts > 0
                starts = (np.cumsum(counts) - counts)[has]
                digests = np.zeros((2, len(part)), np.uint64)
                for k in range(2 if len(starts) else 0):
                    digests[k, has] = np.add.reduceat(mix(shingles + np.uint64(k)), starts)
                ends = np.concatenate([[0], np.cumsum(has * COORDINATES)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.first, len(part)), pa.array(counts.astype(np.int64)),
                    pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(_signatures(shingles, counts).ravel())),
                ], ["doc_id", "n_shingles", "digest", "digest2", "signature"])
    return sketch


def _confirmer(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(texts: pa.Array) -> list[np.ndarray]:
        return [x for part in slices(texts) for shingles, counts in [shingle_sets(part, width)]
                for x in np.split(shingles, np.cumsum(counts)[:-1])]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _prefix_lists(nodes: DataFrame, matches: int) -> DataFrame:
    """The rarest shared lists of each node: node, list, and ``shared``, the length of all its lists together."""
    posts = nodes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("list"))
    lengths = posts.groupBy("list").agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed("list", "of")
    mine = posts.join(lengths, F.col("list") == F.col("of")).groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("n", "list"))).alias("lists"))  # at most COORDINATES of them
    return mine.where(F.size("lists") >= matches).select(
        "node", F.aggregate("lists", F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("shared"),
        F.explode(F.slice("lists", F.lit(1), F.size("lists") - (matches - 1))).alias("kept"),
    ).select("node", "shared", F.col("kept.list").alias("list"))


def _joiner(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between components within each piece of work, as few as join what all of them would join."""
    matches = fewest_matches(percent)

    def links_of(rows: pa.Table) -> pa.RecordBatch:
        nodes, pair = rows.column("node").to_numpy(), rows.column("pair")[0].as_py()
        block, signatures = rows.column("block").to_numpy(), np.vstack(rows.column("signature").to_numpy())
        _, component = np.unique(rows.column("component").to_numpy(), return_inverse=True)
        sets = [x for part in slices(rows.column("text").combine_chunks()) for shingles, counts in [shingle_sets(part, width)]
                for x in np.split(shingles, np.cumsum(counts)[:-1])]
        sizes, forest, links = np.array([len(x) for x in sets]), Forest(len(nodes)), []
        right = np.flatnonzero(block == pair["j"])
        for x in np.flatnonzero(block == pair["i"]):
            others = right[(component[right] != component[x]) & ((signatures[right] == signatures[x]).sum(axis=1) >= matches)]
            for y in others[100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])].tolist():
                if forest.find(component[x]) != forest.find(component[y]):
                    both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                        forest.join(component[x], component[y])
                        links.append((nodes[x], nodes[y]))
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(links_of, runs(batches, "work"))
    return link


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` (a whole number) and ``text``; other columns are ignored. Returns one row for each input
    row: doc_id, n_shingles, component_id (smallest doc_id reachable over links, itself included) and kept
    (whether that is its own). A text that is null, empty or without words has no shingles and is linked with
    nothing. A row without a doc_id has no component and is kept. Rows that repeat a doc_id count as one
    document and get the same component. An empty table gives no rows.
    """
    matches = fewest_matches(percent)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = staged(documents.mapInArrow(
        _sketcher(width), "doc_id long, n_shingles long, digest long, digest2 long, signature array<int>"), "sketches")
    equal = ["digest", "digest2", "n_shingles"]
    rows = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = rows.groupBy(*equal).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    nodes = staged(nodes, "nodes")
    lists = staged(_prefix_lists(nodes, matches), "lists")

    met = lists.select("node").distinct()
    texts = staged(
        documents.join(met, F.col("doc_id") == F.col("node")).select("node", "text")
        .join(nodes.select(F.col("node").alias("id"), "signature"), F.col("node") == F.col("id"))
        .select("node", "signature", "text"), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that collide often enough and whose full sets are similar enough."""
        a, b = ([F.col(c).alias(f"{c}_{side}") for c in texts.columns] for side in "ab")
        equal_coordinates = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")),
                                        F.lit(0), lambda total, x: total + x)
        signed = pairs.join(texts.select(*a[:2]), F.col("a") == F.col("node_a")) \
            .join(texts.select(*b[:2]), F.col("b") == F.col("node_b")).where(equal_coordinates >= matches).select("a", "b")
        full = signed.join(texts.select(a[0], a[2]), F.col("a") == F.col("node_a")) \
            .join(texts.select(b[0], b[2]), F.col("b") == F.col("node_b")).select("a", "b", "text_a", "text_b")
        return staged(full.mapInArrow(_confirmer(width, percent), "a long, b long"), "confirmed")

    hubs = lists.groupBy("list").agg(F.max_by("node", "shared").alias("hub")).withColumnRenamed("list", "of")
    links = linked(lists.join(hubs, F.col("list") == F.col("of")).where("node <> hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    found = connected_components(links).withColumnRenamed("node", "member")
    placed = lists.join(found, F.col("node") == F.col("member"), "left").select(
        "list", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("list").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    apart = staged(placed.join(split.select(F.col("list").alias("of")), F.col("list") == F.col("of")).drop("of"), "apart")
    # Nodes that share a list, directly or over others, form a cluster; links can only be inside one.
    heads = apart.groupBy("list").agg(F.min("node").alias("head")).withColumnRenamed("list", "of")
    clusters = connected_components(apart.join(heads, F.col("list") == F.col("of")).select(F.col("node").alias("a"), F.col("head").alias("b")))
    clusters = clusters.select(F.col("node").alias("member"), F.col("component").alias("cluster"))
    members = apart.select("node", "component").distinct().join(clusters, F.col("node") == F.col("member")).drop("member")
    work = block_pairs(members, "cluster", "node", BLOCK).withColumnRenamed("node", "id").join(texts, F.col("id") == F.col("node"))
    more = staged(work.select("node", "component", "block", "pair", "work", "signature", "text").repartition("work").sortWithinPartitions("work")
                  .mapInArrow(_joiner(width, percent), "a long, b long"), "joined")
    found = connected_components(links.unionByName(more)).withColumnRenamed("node", "member")

    groups = nodes.join(found, F.col("node") == F.col("member"), "left").select(
        *(F.col(c).alias(f"{c}_of") for c in equal), F.coalesce("component", "node").alias("component_id"))
    same = [F.col(c) == F.col(f"{c}_of") for c in equal]
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return sketches.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all documents: shingles of three words, similarity of 0.85 or more."""
    return near_copies(documents_of(spark, tables_dir), width=3, percent=85)
