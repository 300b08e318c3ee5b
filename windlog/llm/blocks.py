"""Comparing the members of groups in blocks, so that no task and no list grows with the square of a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def block_pairs(members: DataFrame, group: str, id_col: str, block: int) -> DataFrame:
    """Give each member of a group of two or more its ``block`` and a row for every ``pair`` of blocks it is in.

    Rows with an equal ``work`` value make one piece of work, of at most about two blocks of members. Groups are
    sized by a count with partial sums; the split is by a hash of the id.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("n"), F.ceil(F.count("*") / block).cast("int").alias("blocks")) \
        .where("n > 1").drop("n").withColumnRenamed(group, "of")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    placed = members.join(sizes, F.col(group) == F.col("of")).drop("of").withColumn(
        "block", F.pmod(F.xxhash64(id_col), F.col("blocks")).cast("int"))
    return placed.withColumn("pair", F.explode(pairs)).drop("blocks").withColumn("work", F.xxhash64(group, "pair"))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of rows with an equal ``key``, across batches; rows arrive sorted by it."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        cuts = np.flatnonzero(np.diff(rows.column(key).to_numpy())) + 1
        for start, end in zip(np.append(0, cuts[:-1]), cuts, strict=True) if len(cuts) else ():
            yield rows.slice(start, end - start).combine_chunks()
        rest = rows.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and len(rest):
        yield rest.combine_chunks()


class Forest:
    """Disjoint sets of small numbers; ``join`` tells whether a link was needed."""

    def __init__(self, n: int) -> None:
        self.root = list(range(n))

    def find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = x = self.root[self.root[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        p, q = self.find(x), self.find(y)
        self.root[max(p, q)] = min(p, q)
        return p != q
