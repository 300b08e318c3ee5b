"""Runs of received offsets: which messages of a topic partition have arrived, in a few rows however many they are.

A run is an unbroken sequence of offsets of one partition, with the number of deliveries in it. Runs can be merged, so
the runs of each batch are added to those already known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlog.operators.ingest import MAX_BROADCAST_REPEATS, drop_repeats
from windlog.operators.joins import broadcast_if_small
from windlog.schemas import RECORD_KEY

RUN = ["partition", "first_offset", "last_offset", "deliveries", "first_arrival", "last_arrival"]
RUN_SCHEMA = ("partition int, first_offset long, last_offset long, deliveries long, "
              "first_arrival timestamp, last_arrival timestamp")
#: Offsets that are first joined up on their own, so that a partition's records are spread over tasks.
BLOCK = 100_000
#: Runs broadcast to look offsets up; with more gaps than that, they are joined by block.
MAX_BROADCAST_RUNS = 100_000
#: Offsets that one task joins up on average.
TASK_OFFSETS = 500_000


def _joined(runs: DataFrame, *within: Column | str) -> DataFrame:
    """Merge runs that overlap or adjoin, among rows equal in ``within``."""
    in_order = Window.partitionBy("partition", *within).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    numbered = runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order))
    return numbered.groupBy("partition", *within, "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("deliveries").alias("deliveries"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))


def merge_runs(*runs: DataFrame) -> DataFrame:
    """One set of runs from several; deliveries add up."""
    both = runs[0].select(*RUN)
    for more in runs[1:]:
        both = both.unionByName(more.select(*RUN))
    return _joined(both).select(*RUN)


def _dealt(records: DataFrame, *keys: str) -> DataFrame:
    """Records dealt out by ``keys``, to as many tasks as keep the offsets of each few.

    The number is given, since adaptive execution joins up shuffle partitions by their compressed size, and offsets
    take many times that in memory.
    """
    tasks = -(-records.count() // TASK_OFFSETS)
    return records.repartition(tasks, *keys) if tasks > 1 else records.repartition(*keys)


def block_runs(records: DataFrame) -> DataFrame:
    """The runs of a table or micro-batch of raw records, cut at the ends of blocks, for :func:`merge_runs`.

    Only positions and arrival times are read, and they are shuffled once.
    """
    placed = records.select("partition", "offset", "broker_ts", F.floor(F.col("offset") / BLOCK).alias("_block"))
    placed = _dealt(placed, "partition", "_block")
    offsets = placed.groupBy("partition", "_block", "offset").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("broker_ts").alias("first_arrival"), F.max("broker_ts").alias("last_arrival"))
    return _joined(offsets.select("partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), "deliveries",
                                  "first_arrival", "last_arrival", "_block"), "_block")


def offset_runs(records: DataFrame) -> DataFrame:
    """The runs of a table or micro-batch of raw records."""
    return merge_runs(block_runs(records))


def unseen(records: DataFrame, runs: DataFrame) -> DataFrame:
    """The records whose offsets lie in none of the runs, one row for each (partition, offset).

    Positions are read twice, so a micro-batch should be persisted.
    """
    known = runs.select(F.col("partition").alias("_partition"), "first_offset", "last_offset")
    small = broadcast_if_small(known, MAX_BROADCAST_RUNS)
    if small is known:
        # Many gaps: a run is listed under each block it touches, and met there.
        blocks = F.sequence(F.floor(F.col("first_offset") / BLOCK), F.floor(F.col("last_offset") / BLOCK))
        small = known.withColumn("_block", F.explode(blocks))
        in_block = F.floor(F.col("offset") / BLOCK) == F.col("_block")
    else:
        in_block = F.lit(True)
    seen = (F.col("partition") == F.col("_partition")) & in_block & F.col("offset").between(F.col("first_offset"), F.col("last_offset"))
    fresh = records.join(small, seen, "left_anti")
    repeats = _dealt(records.select(*RECORD_KEY), *RECORD_KEY).groupBy(*RECORD_KEY).count().filter("count > 1").select(*RECORD_KEY)
    n = repeats.limit(MAX_BROADCAST_REPEATS + 1).count()
    if n > MAX_BROADCAST_REPEATS:
        return fresh.distinct()
    return drop_repeats(fresh, repeats) if n else fresh


def ledger(runs: DataFrame) -> DataFrame:
    """Runs as a report: repeated deliveries, and the offsets missing between a run and the one before it."""
    distinct = F.col("last_offset") - F.col("first_offset") + 1
    before = F.lag("last_offset").over(Window.partitionBy("partition").orderBy("first_offset"))
    return runs.select("partition", "first_offset", "last_offset", "deliveries", (F.col("deliveries") - distinct).alias("repeated"),
                       F.coalesce(F.col("first_offset") - before - 1, F.lit(0)).alias("missing_before"), "first_arrival", "last_arrival")
