"""Counts per service in epoch-aligned tumbling event-time windows.

The same functions serve batch frames and streams: on a stream they add the
watermark, which bounds state and drops rows for windows already closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlog import config
from windlog.functions.time import window_text
from windlog.operators.ingest import parsed_narrow


def _windowed(df: DataFrame, window: str, watermark: str | None) -> DataFrame:
    if df.isStreaming and watermark:
        df = df.withWatermark("event_time", watermark)
    return df


def window_counts(parsed: DataFrame, *, count_col: str, level: str | None = None,
                  window: str = config.WINDOW, watermark: str | None = config.WATERMARK_DELAY) -> DataFrame:
    """Rows with an event time counted per (window, service); ``level`` keeps one level only.

    A NULL service is its own group. Output: window_start, window_end, service, ``count_col``.
    """
    df = parsed.filter(F.col("event_time").isNotNull())
    if level is not None:
        df = df.filter(F.col("level") == F.lit(level))
    df = _windowed(df, window, watermark)
    agg = df.groupBy(F.window("event_time", window).alias("w"), "service").agg(F.count(F.lit(1)).alias(count_col))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "service", count_col)


def combined_counts(parsed: DataFrame, *, level: str = config.ERROR_LEVEL, window: str = config.WINDOW,
                    watermark: str | None = config.WATERMARK_DELAY) -> DataFrame:
    """Requests and errors per (window, service) in one aggregate and one watermark."""
    df = _windowed(parsed.filter(F.col("event_time").isNotNull()), window, watermark)
    agg = df.groupBy(F.window("event_time", window).alias("w"), "service").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("level") == F.lit(level)).alias("error_count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "service", "request_count", "error_count")


def as_documents(counts: DataFrame, count_col: str) -> DataFrame:
    """Window bounds as ISO text with milliseconds and a literal Z, beside service and count."""
    return counts.select(window_text(F.col("window_start")).alias("window_start"),
                         window_text(F.col("window_end")).alias("window_end"),
                         "service", F.col(count_col))


def batch_window_counts(records: DataFrame, *, count_col: str, level: str | None = None,
                        window: str = config.WINDOW) -> DataFrame:
    """Window counts over a landed record table, each (partition, offset) once.

    Copies are dropped by key before parsing, so only keys cross a shuffle
    besides the map-side combined counts.
    """
    parsed = parsed_narrow(records, "event_time", "service", "level")
    return window_counts(parsed, count_col=count_col, level=level, window=window, watermark=None)


def batch_combined_counts(records: DataFrame, *, level: str = config.ERROR_LEVEL,
                          window: str = config.WINDOW) -> DataFrame:
    parsed = parsed_narrow(records, "event_time", "service", "level")
    return combined_counts(parsed, level=level, window=window, watermark=None)
