"""Exact decimal aggregates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(values: Column) -> Column:
    """Mean of a decimal column as a wide decimal (sum / count, 20+ digits of scale).

    Spark's ``avg`` keeps only four extra digits, which can round a
    half-cent case the wrong way once it is rounded again.
    """
    return F.sum(values) / F.count(values)


def round_half_up(value: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` digits and type as decimal(precision, scale)."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")
