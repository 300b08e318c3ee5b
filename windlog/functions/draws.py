"""Seeded random draws that depend only on a seed, a purpose and a row id.

Spark's ``rand(seed)`` depends on partitioning; these hash draws do not, so a
generated table is the same however it is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 53)


def unit_draw(seed: int, purpose: str, *ids: Column) -> Column:
    """A uniform double in [0, 1) from (seed, purpose, ids)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *ids)
    # Keep 53 bits so the double is exact, then scale to [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_SCALE)


def int_draw(seed: int, purpose: str, lo: Column, hi: Column, *ids: Column) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    span = (hi.cast("long") - lo.cast("long") + F.lit(1))
    return (lo.cast("long") + F.floor(unit_draw(seed, purpose, *ids) * span)).cast("int")
