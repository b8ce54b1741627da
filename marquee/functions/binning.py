"""Equal-width binning with the last bin closed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Histogram range: ``[lo, hi]``, widened to ``lo - 0.5 .. hi + 0.5`` when they are equal."""
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    same = lo_d == hi_d
    return F.when(same, lo_d - 0.5).otherwise(lo_d), F.when(same, hi_d + 0.5).otherwise(hi_d)


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``x`` among ``bins`` equal bins over ``[lo, hi]``.

    Bin i covers ``[lo + (i-1)w, lo + iw)``; the last bin also holds ``hi``.
    ``lo`` and ``hi`` must already be the histogram range (see :func:`bin_range`).
    """
    pos = F.floor((x.cast("double") - lo) * F.lit(float(bins)) / (hi - lo)).cast("int") + 1
    return F.least(F.lit(bins), pos)


def bin_edge(lo: Column, hi: Column, bins: int, index: Column) -> Column:
    """Edge ``index`` (0..bins) of the equal-width grid: ``lo + index * ((hi - lo) / bins)``."""
    return lo + index.cast("double") * ((hi - lo) / F.lit(float(bins)))
