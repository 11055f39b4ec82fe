"""Linear colour scales over ``#rrggbb`` stops, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Palette used when a layer names one that the ramp table lacks.
FALLBACK_PALETTE = "YlOrRd_09"


def scaled_position(value: Column, lo: Column, hi: Column) -> Column:
    """``(value - lo) / (hi - lo)``; 0 when ``hi == lo``; null for a null value."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((value - lo) / (hi - lo)))


def _channel(color: Column, i: int) -> Column:
    return F.conv(F.substring(color, 2 + 2 * i, 2), 16, 10).cast("int")


def interpolate(stops: Column, scaled: Column, missing: str = "transparent") -> Column:
    """Fill colour at ``scaled`` in [0, 1] over evenly spaced ``stops``.

    Stop ``k`` of ``n`` sits at ``k / (n - 1)``. Each of red, green and blue
    is interpolated linearly between the two stops around ``scaled`` and
    rounded half up; the result is lower-case ``#rrggbb``. A null position
    gives ``missing``.
    """
    last = F.size(stops) - 1
    p = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)) * last
    k = F.greatest(F.least(F.floor(p).cast("int"), last - 1), F.lit(0))
    t = p - k
    c0 = F.element_at(stops, k + 1)
    c1 = F.element_at(stops, F.least(k + 2, F.size(stops)))
    parts = []
    for i in range(3):
        a, b = _channel(c0, i), _channel(c1, i)
        v = F.floor(a + (b - a) * t + F.lit(0.5)).cast("int")
        parts.append(F.lpad(F.lower(F.hex(v)), 2, "0"))
    return F.when(scaled.isNull(), F.lit(missing)).otherwise(F.concat(F.lit("#"), *parts))
