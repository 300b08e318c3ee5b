"""Drop re-delivered records inside a query that has a watermark.

Keys leave the state once the watermark passes them. Jobs without a watermark use :mod:`windlog.streaming.deliveries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from windlog.schemas import RECORD_KEY


def drop_redelivered(records: DataFrame) -> DataFrame:
    """Keep the first delivery of each (partition, offset) of a stream that carries the query's watermark."""
    return records.dropDuplicatesWithinWatermark(RECORD_KEY)
