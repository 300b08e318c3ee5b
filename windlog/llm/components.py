"""Connected components of a graph of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from windlog.llm.staging import staged


def _to_smallest(edges: DataFrame, keep: Column) -> DataFrame:
    """Link what each node ``u`` is linked with to the smallest node among them and ``u``.

    Only the minimum is gathered per node, with partial sums before the shuffle; the join that follows is a
    plain one, which adaptive execution splits where a node has very many links.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("node"), F.least("u", "least").alias("root"))
    return edges.join(least, F.col("u") == F.col("node")).where(keep).select(F.col("v").alias("u"), F.col("root").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (smallest node reachable) of links between the columns ``a`` and ``b``.

    Large-star and small-star steps alternate until every node is linked with its smallest one alone. Each pass
    is written to the shared folder. Nodes without a link to another node are absent; no links give no rows.
    """
    state = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    print_of = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = None
    while (now := state.agg(print_of).head()[0]) != before and now[0]:
        before = now
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, F.col("v") > F.col("u")).distinct()
        small = large.groupBy("u").agg(F.min("v").alias("root")).withColumnRenamed("u", "node")
        small = large.join(small, F.col("u") == F.col("node")).select(
            F.explode(F.array("u", "v")).alias("u"), F.col("root").alias("v"))
        state = staged(small.where("u <> v").distinct(), "links")
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
