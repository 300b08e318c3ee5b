"""Ranked lexical search: the best documents for each item of a set, found on two trees at once.

A document is a vector with one coordinate for each term it shares with the items, an item the vector of its terms'
weights; the score is their product. Neighbouring documents form the leaves of a tree whose nodes hold the largest
value of each coordinate, and so do the items. The product of two nodes bounds the score of every pair below them, so
where it stays under the weakest score that still counts for any of the node's items, the whole batch is passed over.
Products of whole numbers stay exact in doubles, as they are far below 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from windlog.llm.staging import documents_of, staged
from windlog.llm.words import TextSlice, slices

BEST = 50
#: Terms of items searched for together; more items are searched in blocks of about as many.
BLOCK_TERMS = 10_000
#: Documents of a tree's root, its nodes and its leaves.
ROOT, NODE, LEAF = 1024, 128, 16
#: Items below a node of their tree.
ITEMS = 8
#: Coordinates of a root's documents held at once; fewer documents are taken where they have more.
_HELD = 1 << 23

_TERM = np.zeros(256, bool)
_TERM[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Terms(TextSlice):
    """Runs of digits, letters A to Z of either case, and characters beyond ASCII."""

    @cached_property
    def solid(self) -> np.ndarray:
        return _TERM[self.data]


def _terms(texts: pa.Array) -> Iterator[tuple[TextSlice, np.ndarray]]:
    """Slices of the texts with the hashes of their terms."""
    for part in slices(texts):
        part = Terms(part.first, part.data, part.offsets)
        yield part, part.hashes(*part.spans, fold=True).view(np.int64)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, terms in _terms(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(part.first + part.text_of_word)), pa.array(terms)], ["item_id", "term"])


def _vectors(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of terms, the terms that are in the vocabulary, and how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes in _terms(batch.column("text")):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, times = np.unique(part.text_of_word[known] * len(vocabulary) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (pairs % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, len(part)), pa.array(np.diff(part.first_word)), *lists],
                                                 ["doc_id", "n", "terms", "times"])
    return count


@dataclass(frozen=True)
class ItemTree:
    """Items as rows of weights, similar ones together, and the largest weights of every ``ITEMS`` of them."""

    ids: list
    terms: list[np.ndarray]
    weights: np.ndarray

    @cached_property
    def leaves(self) -> np.ndarray:
        rows = np.zeros((-(-len(self.ids) // ITEMS) * ITEMS, len(self.weights)))
        for row, own in enumerate(self.terms):
            rows[row, own] = self.weights[own]
        return rows

    @cached_property
    def nodes(self) -> np.ndarray:
        return self.leaves.reshape(-1, ITEMS, len(self.weights)).max(axis=1)


def _impacts(n: np.ndarray, times: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What an occurrence count is worth in a document of ``n`` terms."""
    length = 50 + 50 * n * documents // max(all_terms, 1)
    return 1_000_000_000 * times // (1000 * times + 20 * length)


def _flat(batch: pa.RecordBatch, documents: int, all_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and impact of every coordinate of a batch."""
    lists = batch.column("terms")
    row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
    times = batch.column("times").flatten().to_numpy().astype(np.int64)
    return row, lists.flatten().to_numpy(), _impacts(batch.column("n").to_numpy()[row], times, documents, all_terms)


def _placer(weights: np.ndarray, documents: int, all_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the two terms that weigh most in a document, by which documents are neighbours."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, impact = _flat(batch, documents, all_terms)
            order = np.lexsort((term, -weights[term] * impact, row))
            starts = np.searchsorted(row, np.arange(len(batch) + 1))
            tops = [np.where(starts[:-1] + k < starts[1:], term[order][np.minimum(starts[:-1] + k, max(len(term) - 1, 0))], -1)
                    if len(term) else np.full(len(batch), -1) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(t.astype(np.int32)) for t in tops)], [*batch.schema.names, "top", "next"])
    return place


class Found:
    """The best documents so far for each item, and the weakest score that still counts."""

    def __init__(self, items: int, best: int) -> None:
        self.best, self.weakest = best, np.ones(items)
        self.rows = [np.zeros(0, np.int64)] * 3
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, items: np.ndarray, documents: np.ndarray, scores: np.ndarray) -> None:
        self.new.append((items, documents, scores.astype(np.int64)))

    def settle(self) -> None:
        items, documents, scores = (np.concatenate([old, *new]) for old, new in zip(self.rows, zip(*self.new, strict=True) if self.new else [()] * 3, strict=True))
        order = np.lexsort((documents, -scores, items))
        items, documents, scores = items[order], documents[order], scores[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        last = rank == self.best - 1
        self.weakest[items[last]] = scores[last]
        kept = rank < self.best
        self.rows, self.new = [items[kept], documents[kept], scores[kept]], []


def _search(tree: ItemTree, documents: int, all_terms: int, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def visit(found: Found, ids: np.ndarray, vectors: np.ndarray, columns: np.ndarray, nodes: np.ndarray, width: int) -> None:
        """Compare documents with the items below ``nodes``; ``width`` is the size of the batches tried next."""
        if width == 1:
            items = (nodes[:, None] * ITEMS + np.arange(ITEMS)).ravel()
            items = items[items < len(tree.ids)]
            scores = tree.leaves[np.ix_(items, columns)] @ vectors.T
            item, document = np.nonzero(scores >= found.weakest[items][:, None])
            found.add(items[item], ids[document], scores[item, document])
            return
        starts = np.arange(0, len(ids), width)
        bounds = tree.nodes[np.ix_(nodes, columns)] @ np.maximum.reduceat(vectors, starts, axis=0).T
        weakest = np.append(found.weakest, np.full(len(tree.leaves) - len(tree.ids), np.inf)).reshape(-1, ITEMS).min(axis=1)
        for k, start in enumerate(starts.tolist()):
            open_ = nodes[bounds[:, k] >= weakest[nodes]]
            if len(open_):
                own = vectors[start:start + width]
                used = own.any(axis=0)
                visit(found, ids[start:start + width], own[:, used], columns[used], open_, {ROOT: NODE, NODE: LEAF, LEAF: 1}[width])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Found(len(tree.ids), best)

        def root(part: pa.RecordBatch) -> None:
            row, term, impact = _flat(part, documents, all_terms)
            columns, column = np.unique(term, return_inverse=True)
            if len(columns) * len(part) > _HELD and len(part) > 1:
                root(part.slice(0, len(part) // 2))
                root(part.slice(len(part) // 2))
                return
            vectors = np.zeros((len(part), len(columns)))
            vectors[row, column] = impact
            visit(found, part.column("doc_id").to_numpy(), vectors, columns, np.arange(len(tree.nodes)), ROOT)
            found.settle()

        for batch in batches:
            for start in range(0, len(batch), ROOT):
                root(batch.slice(start, ROOT))
        items, ids, scores = found.rows
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])
    return search


def _best_of_block(documents: DataFrame, terms: DataFrame, best: int) -> DataFrame:
    """The best documents for the items of one block, whose terms fit into memory."""
    spark = documents.sparkSession
    rows = terms.collect()
    if not rows:
        return spark.createDataFrame([], f"item_id {dict(terms.dtypes)['item_id']}, rank int, doc_id long, score long")
    vocabulary = np.unique(np.array([r.term for r in rows], np.int64))
    vectors = staged(documents.mapInArrow(_vectors(vocabulary), "doc_id long, n long, terms array<int>, times array<int>"), "search-vectors")
    held, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).head()
    spread = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        spread[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in spread.tolist()], float)
    own: dict = {}
    for r in rows:
        own.setdefault(r.item_id, []).append(r.term)
    found = {item: np.searchsorted(vocabulary, np.array(t, np.int64)) for item, t in own.items()}
    # Items with the same rarest terms become neighbours.
    ids = sorted(found, key=lambda item: sorted(found[item].tolist(), key=lambda t: (-weights[t], t))[:4])
    tree = ItemTree(ids, [found[item] for item in ids], weights)
    placed = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _placer(weights, held, all_terms), "doc_id long, n long, terms array<int>, times array<int>, top int, next int")
    near = placed.repartitionByRange("top", "next", "doc_id").sortWithinPartitions("top", "next", "n", "doc_id")
    scores = near.mapInArrow(_search(tree, held, all_terms, best), "item long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {dict(terms.dtypes)['item_id']}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")).cast("int")
    return scores.withColumn("rank", rank).where(F.col("rank") <= best).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item, by how much the terms they share weigh.

    Reads ``doc_id`` (whole numbers) and ``text`` of the documents, ``item_id`` and ``text`` of the items; other
    columns are ignored. Rows with one ``item_id``, null included, are one item with the terms of all of them. Documents
    without an id count for the weights and are never returned; rows with the same id are ranked each on its own.
    Returns item_id, rank, doc_id and score, equal scores by document. Items that share no term with a document
    have no rows, and empty tables give none.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = dict(items.dtypes)["item_id"]
    terms = staged(items.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _item_terms, f"item_id {kind}, term long").distinct(), "search-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    place = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = [_best_of_block(documents, terms.where(place == block), best) for block in range(blocks)]
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search_documents(documents_of(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
