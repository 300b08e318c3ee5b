"""Count revisions kept in file sets per day, of which closed days are compacted.

A manifest names the file sets that count for each store and day. A change writes its files first and a new version of
the manifest last, in one step, so a run that fails leaves everything as it was. Files that no manifest names any
more stay until the owner of the folder removes them, so running readers aren't disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlog.operators.joins import broadcast_if_small
from windlog.operators.revisions import latest_revisions
from windlog.schemas import LATEST_COUNT
from windlog.sources.results import folder_values, path_exists

STORE = ["series", "index_name"]
DAY = [*STORE, "day"]
#: How long after a day's end its store must hold a later window: the live job's watermark delay.
CLOSED_AFTER_S = 20
MAX_BROADCAST_DAYS = 1_000_000
_SCHEMA = LATEST_COUNT.simpleString()[len("struct<"):-1].replace(":", " ")


class DayStore:
    """Revisions of any number of stores under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # The manifest -------------------------------------------------------------------------
    def version(self) -> int:
        """The newest complete manifest, 0 if there is none."""
        versions = sorted((int(v) for v in folder_values(self.spark, f"{self.root}/manifest", "version")), reverse=True)
        return next((v for v in versions if path_exists(self.spark, f"{self.root}/manifest/version={v}/_SUCCESS")), 0)

    def manifest(self) -> DataFrame:
        """File sets by store and day; ``compacted`` tells which hold one row per key."""
        schema = "series string, index_name string, day date, file_set string, compacted boolean"
        version = self.version()
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/manifest/version={version}")

    def _publish(self, manifest: DataFrame, after: int) -> None:
        """Put a new manifest into force; fails if another run has changed the store since version ``after``."""
        taken = [int(v) for v in folder_values(self.spark, f"{self.root}/manifest", "version")]
        if self.version() != after:
            raise RuntimeError(f"{self.root} was changed by another run; nothing was lost, run again")
        manifest.coalesce(1).write.parquet(f"{self.root}/manifest/version={max([after, *taken]) + 1}")

    def _write(self, rows: DataFrame, compacted: bool) -> DataFrame:
        """Write rows as a new file set, and return its manifest entries."""
        name = uuid.uuid4().hex
        rows = rows.select(*LATEST_COUNT.fieldNames()).withColumn("day", F.to_date("window_start"))
        # Each day goes to few files; adaptive execution splits large ones.
        rows.hint("rebalance", *DAY).write.partitionBy(*DAY).parquet(f"{self.root}/rows/file_set={name}")
        written = self._rows().filter(F.col("file_set") == name).select(*DAY).distinct()
        return written.select(*DAY, F.lit(name).alias("file_set"), F.lit(compacted).alias("compacted"))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(f"{_SCHEMA}, file_set string, day date").option("basePath", f"{self.root}/rows").parquet(f"{self.root}/rows")

    # Rows ---------------------------------------------------------------------------------
    def append(self, revisions: DataFrame) -> None:
        """Add revisions as they are, also for days that are compacted already."""
        before = self.version()
        entries = self._write(revisions, compacted=False)
        self._publish(self.manifest().unionByName(entries), before)

    def read(self) -> DataFrame:
        """Every row that counts: series, index_name, window bounds, service, count, batch_id."""
        if not self.version():
            return self.spark.createDataFrame([], LATEST_COUNT)
        return self._live(self.manifest()).select(*LATEST_COUNT.fieldNames())

    def _live(self, entries: DataFrame) -> DataFrame:
        """The rows of some manifest entries; only their folders are read."""
        return self._rows().join(broadcast_if_small(entries.select(*DAY, "file_set"), MAX_BROADCAST_DAYS), [*DAY, "file_set"], "left_semi")

    def closed(self, day: Column) -> Column:
        """Whether a day is over, given the store's newest window as column ``newest``."""
        end = F.date_add(day, 1).cast("timestamp")
        return F.coalesce(F.unix_micros("newest") >= F.unix_micros(end) + CLOSED_AFTER_S * 1_000_000, F.lit(False))

    def newest(self) -> DataFrame:
        """Each store's newest window."""
        return self.read().groupBy(*STORE).agg(F.max("window_start").alias("newest"))

    def compact(self) -> int:
        """Rewrite closed days that have changed, with the latest revision of each key; returns their number.

        Files of all other days stay as they are.
        """
        before, manifest = self.version(), self.manifest()
        ended = manifest.join(self.newest(), STORE).filter(self.closed(F.col("day"))).select(*manifest.columns)
        days = ended.groupBy(*DAY).agg(F.every("compacted").alias("done"), F.count(F.lit(1)).alias("sets")).filter("NOT done OR sets > 1").select(*DAY)
        n = days.count()
        if n:
            days = broadcast_if_small(days, MAX_BROADCAST_DAYS)
            rows = latest_revisions(self._live(manifest.join(days, DAY, "left_semi")), "count", key=["series", "index_name", "window_start", "service"])
            entries = self._write(rows, compacted=True)
            self._publish(manifest.join(days, DAY, "left_anti").select(*manifest.columns).unionByName(entries), before)
        return n
