"""A lasting log of what each micro-batch read and how long it took."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from windlog.functions.time import bucket_start
from windlog.sources.results import path_exists

SCHEMA = ("query string, batch_id long, started_at timestamp, duration_ms long, input_rows long, "
          "arrived long, first_arrival timestamp, watermark timestamp, late_rows long")
#: Name of the metrics that a counting query observes before its watermark: ``arrived`` and ``first_arrival``.
ARRIVALS = "arrivals"


def observe_arrivals(records: DataFrame) -> DataFrame:
    """Have the progress of a streaming query tell how many of these records each micro-batch brought."""
    return records.observe(ARRIVALS, F.count(F.lit(1)).alias("arrived"), F.min("broker_ts").alias("first_arrival"))


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


class ProgressLog(StreamingQueryListener):
    """Writes one row per micro-batch as soon as it ends, so none is forgotten however long a query runs.

    Add it with ``spark.streams.addListener`` before the queries start. A batch that is run again after a restart
    has a row for each run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        seen = p.observedMetrics.get(ARRIVALS)
        arrived, first_arrival = (seen.arrived, seen.first_arrival) if seen else (None, None)
        # Before any event time is known, the watermark stands at the epoch.
        watermark = _instant(p.eventTime["watermark"]) if "watermark" in p.eventTime else None
        row = (p.name, p.batchId, _instant(p.timestamp), int(p.durationMs.get("triggerExecution", p.batchDuration)), p.numInputRows,
               arrived, first_arrival, watermark if watermark and watermark.timestamp() else None,
               sum(o.numRowsDroppedByWatermark for o in p.stateOperators))
        self.spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """All rows so far."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)


def pace(progress: DataFrame, query: str, due_ms: int) -> DataFrame:
    """The micro-batches of a query that read rows, and whether each ended before the next was due."""
    return progress.filter((F.col("query") == query) & (F.col("input_rows") > 0)).select(
        "batch_id", "started_at", "duration_ms", "input_rows", (F.col("duration_ms") <= due_ms).alias("on_time"))


def watermark_drops(progress: DataFrame, series: dict[str, str], width_s: int) -> DataFrame:
    """Records that each micro-batch brought to the named queries, and how many of them came behind the watermark.

    ``series`` maps query names to the names shown. A batch is placed in the arrival slice of ``width_s`` seconds
    that its first record lies in. A record that is delivered again counts again, mostly as a late one.
    """
    values = ["arrived", "first_arrival", "watermark", "late_rows"]
    last = progress.filter(F.col("query").isin(*series) & (F.col("arrived") > 0)).groupBy("query", "batch_id").agg(
        F.max_by(F.struct(*values), "started_at").alias("run")).select("query", "batch_id", "run.*")
    shown = F.coalesce(*[F.when(F.col("query") == query, F.lit(name)) for query, name in series.items()])
    return last.select(shown.alias("series"), bucket_start(F.col("first_arrival"), width_s).alias("arrival_start"), "batch_id",
                       F.col("arrived").alias("records"), "watermark", F.col("late_rows").alias("dropped_records"))
