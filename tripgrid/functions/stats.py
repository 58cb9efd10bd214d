"""Exact rounding of group-size means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(n: Column, g: Column) -> Column:
    """n / g rounded half up to two decimals, computed on integers.

    floor((200 n + g) / (2 g)) / 100 avoids double rounding: 41 trips in 40
    groups give 1.03 and 201 in 200 give 1.01. Null when there is no group.
    """
    n = n.cast("long")
    g = g.cast("long")
    num = F.lit(200) * n + g
    den = F.lit(2) * g
    safe_den = F.when(den > 0, den)
    # Subtracting the remainder first makes the division exact.
    hundredths = ((num - F.pmod(num, safe_den)) / safe_den).cast("long")
    return F.when(g > 0, hundredths / F.lit(100.0))
