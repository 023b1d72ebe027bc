"""Time conversions: epoch numbers to timestamps, and window bound formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(expr: str | Column) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def from_epoch_seconds(expr: str | Column) -> Column:
    return F.timestamp_seconds(_col(expr))


def from_epoch_millis(expr: str | Column) -> Column:
    return F.timestamp_millis(_col(expr))


def to_epoch_millis(expr: str | Column) -> Column:
    return F.unix_millis(_col(expr))


def format_utc(expr: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in the session zone, which jobs pin to UTC."""
    return F.date_format(_col(expr), WINDOW_FORMAT)


def floor_to(expr_ms: str | Column, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned window of ``size_ms`` holding the time."""
    x = _col(expr_ms)
    return x - F.pmod(x, F.lit(size_ms))
