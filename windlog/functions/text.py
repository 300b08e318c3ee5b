"""Display text helpers for the recent-events feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_of_day(ts: Column) -> Column:
    """Text after the first 'T' up to the next 'T' or the end; '' when absent."""
    return F.coalesce(F.try_element_at(F.split(ts, "T"), F.lit(2)), F.lit(""))


def with_unit(n: Column, unit: str = "ms") -> Column:
    """A number as decimal text followed by a unit; NULL stays NULL."""
    return F.concat(n.cast("string"), F.lit(unit))
