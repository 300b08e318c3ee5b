"""Rates, grades and clamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windlog import config


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half up to one decimal on the exact fraction.

    Integer arithmetic keeps it exact: floor((2000 * part + whole) / (2 * whole)) / 10.
    Zero when ``whole`` is zero.
    """
    num = F.lit(2000).cast("decimal(38,0)") * part.cast("decimal(38,0)") + whole.cast("decimal(38,0)")
    den = F.lit(2).cast("decimal(38,0)") * whole.cast("decimal(38,0)")
    tenths = int_div(num, den)
    return F.when(whole > 0, (tenths.cast("double") / F.lit(10.0))).otherwise(F.lit(0.0))


def int_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integers: the numerator is made a multiple first."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def alarm(rate: Column, above: float = config.ALARM_ABOVE) -> Column:
    """Danger flag read from the rounded rate; strict."""
    return rate > F.lit(float(above))


def severity(n: Column, warning_above: int = config.WARNING_ABOVE,
             critical_above: int = config.CRITICAL_ABOVE) -> Column:
    """'critical' above ``critical_above``, 'warning' above ``warning_above``, else 'normal'."""
    return (F.when(n > F.lit(critical_above), F.lit("critical"))
            .when(n > F.lit(warning_above), F.lit("warning"))
            .otherwise(F.lit("normal")))


def clamp_burst(count: Column, lo: int = config.MIN_BURST, hi: int = config.MAX_BURST) -> Column:
    """Requested event count clamped to [lo, hi]; NULL counts as ``lo``."""
    return F.greatest(F.lit(lo), F.least(F.coalesce(count, F.lit(lo)), F.lit(hi))).cast("int")
