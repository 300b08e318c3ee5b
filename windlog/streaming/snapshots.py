"""Results kept per micro-batch, so that a replayed batch rewrites its own and a restart goes on from the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog.sources.results import folder_values


class SnapshotStore:
    """Per-batch snapshots in a Parquet dataset partitioned by batch_id; readers take the newest.

    The newest is found by listing folder names, and only its files are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, snapshot: DataFrame, batch_id: int) -> None:
        (snapshot.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def next_id(self) -> int:
        """The batch id after the newest."""
        return max([-1, *(int(v) for v in folder_values(self.spark, self.path, "batch_id"))]) + 1

    def _read(self, before: int | None = None) -> DataFrame | None:
        ids = [int(v) for v in folder_values(self.spark, self.path, "batch_id")]
        ids = ids if before is None else [i for i in ids if i < before]
        return self.spark.read.parquet(f"{self.path}/batch_id={max(ids)}") if ids else None

    def latest(self) -> DataFrame | None:
        """The newest snapshot, or None."""
        return self._read()

    def every(self, schema: str) -> DataFrame:
        """The rows of all snapshots."""
        if not folder_values(self.spark, self.path, "batch_id"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, batch_id long").parquet(self.path).drop("batch_id")

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest snapshot of an earlier batch, or None."""
        return self._read(int(batch_id))
