"""Packing documents into training sequences along a space-filling curve.

A document's vector is the mean of hashed directions of its tokens in a few dimensions. The Hilbert curve turns it
into one number that keeps neighbours together. Documents are range-partitioned and sorted by it, and each
partition is cut into sequences, so a sequence holds similar documents. Where a partition ends, the rest is cut
into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from windlog.llm.staging import documents_of, staged
from windlog.llm.tokens import encoder

DIMENSIONS, CURVE_BITS = 4, 12
#: Texts are encoded in groups of this many rows, and pieces handed on in others, so a worker holds few ids at once.
ENCODED, ROWS = 500, 3000
_SEQUENCES_BITS = 40


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of points with whole coordinates below ``2**bits`` (one row each)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def _placer(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        size = max(words.tokenizer.get_vocab_size(), end_id + 1)
        directions = np.random.default_rng(DIMENSIONS).uniform(-1, 1, (size, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for row in range(0, len(batch), ENCODED):
                part = batch.slice(row, ENCODED)
                ids, counts = words.encode(part.column("text"))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                counts = counts + 1
                ends = np.cumsum(counts)
                starts = ends - counts
                mean = np.stack([np.add.reduceat(directions[ids, d].astype(float), starts) for d in range(DIMENSIONS)], axis=1) / counts[:, None]
                key = hilbert_key(((mean + 1) * ((1 << CURVE_BITS - 1) - 0.5)).astype(np.int64), CURVE_BITS)
                offsets = np.append(starts, ends[-1:]).astype(np.int64) * ids.itemsize
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(key), packed], ["doc_id", "curve", "ids"])
    return place


def _cutter(dtype: str, length: int, kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << _SEQUENCES_BITS
        room, open_, done = length, [], []

        def close(pieces: list[tuple], sequence: int) -> None:
            offset = 0
            for doc_id, start, total, ids in pieces:
                done.append((doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)

        def flush() -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
            done.clear()
            return out

        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids, start = np.frombuffer(raw.as_buffer(), dtype), 0
                while start < len(ids):
                    piece = ids[start:start + room]
                    open_.append((doc_id, start, len(ids), piece))
                    start, room = start + len(piece), room - len(piece)
                    if not room:
                        close(open_, sequence)
                        sequence, room, open_ = sequence + 1, length, []
                if len(done) >= ROWS:
                    yield flush()
        left = length - room
        while left:  # the largest power of two comes first
            room = 1 << left.bit_length() - 1
            left -= room
            own = []
            while room:
                doc_id, start, total, ids = open_.pop(0)
                own.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    open_.insert(0, (doc_id, start + room, total, ids[room:]))
                room -= len(own[-1][3])
            close(own, sequence)
            sequence += 1
        if done:
            yield flush()
    return cut


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``length`` ids; similar documents share sequences.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a vocabulary file that
    every worker can read. A document is the ids of its text and ``end_id``, so a null or empty text is that one
    id. Returns one row for each piece: doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset in the sequence, and ids (little-endian unsigned 32-bit). Every id of every row, repeated
    rows too, is in exactly one piece. Sequences are full, or as long as a power of two. An empty table gives no
    rows.
    """
    spark = documents.sparkSession
    kind = dict(documents.dtypes)["doc_id"]
    coded = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _placer(tokenizer, end_id), f"doc_id {kind}, curve long, ids binary")
    coded = staged(coded, "tokens")  # range boundaries are sampled from it without encoding the texts twice
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Equal documents have equal keys; their ids and contents keep a large group of them apart.
    order = ["curve", "doc_id", F.crc32("ids")]
    dtype = encoder(tokenizer).dtype
    arrow = pa.schema([("doc_id", {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])]).field(0).type
    return coded.repartitionByRange(n, *order[:2]).sortWithinPartitions(*order).mapInArrow(
        _cutter(np.dtype(dtype).str, length, arrow),
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids, with a checksum of each piece's ids."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents_of(spark, tables_dir), f"{folder}/word_bpe_49k.json").select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
