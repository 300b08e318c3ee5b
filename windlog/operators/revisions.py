"""Stored count revisions: the live job appends the running total of a window
each time a micro-batch changes it, and a retried batch may write its rows
twice. The current count of a window is the revision with the highest
batch_id; summing revisions over-counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["index_name", "window_start", "service"]


def latest_revisions(docs: DataFrame, count_col: str, key: list[str] | None = None) -> DataFrame:
    """One row per key: window_end, count and batch_id of the highest-batch_id revision.

    Rows equal in key and batch_id are exact copies, so the choice is unique.
    Each value is taken with its own fixed-width aggregate so the plan stays a
    hash aggregate with a map-side partial step; a key has only a handful of
    revisions, so no group grows with the data.
    """
    key = key or DOC_KEY
    return docs.groupBy(*key).agg(
        F.max_by("window_end", "batch_id").alias("window_end"),
        F.max_by(count_col, "batch_id").alias(count_col),
        F.max("batch_id").alias("batch_id"))


def revision_summary(docs: DataFrame, count_col: str, key: list[str] | None = None) -> DataFrame:
    """Per key: the latest count, the number of stored rows and the sum of their counts."""
    key = key or DOC_KEY
    return docs.groupBy(*key).agg(
        F.max_by(count_col, "batch_id").alias("latest_count"),
        F.count(F.lit(1)).alias("revisions"),
        F.sum(count_col).alias("revision_sum"))


def store_rows(docs: DataFrame, index_name: str) -> DataFrame:
    """Rows of one store, by exact index name."""
    return docs.filter(F.col("index_name") == F.lit(index_name))


def stores_with_prefix(docs: DataFrame, prefix: str) -> DataFrame:
    """Rows of every store whose name starts with ``prefix`` (case-sensitive), duplicates kept."""
    return docs.filter(F.col("index_name").startswith(prefix))
