"""Rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int = 2) -> Column:
    """x * 10^p rounded half to even, divided by 10^p (pandas' rounding)."""
    scale = 10.0 ** places
    return F.rint(_col(c) * scale) / scale



def kb(c, places: int = 2) -> Column:
    """Bytes to kilobytes (1024), rounded."""
    return F.round(_col(c) / 1024.0, places)

