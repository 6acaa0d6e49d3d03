"""Scalar column expressions used to compute deal features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealcast.schema import LOST, WON


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def outcome(stage: Column) -> Column:
    """Map a deal stage to its label: 1 for won, 0 for lost and null unless it matches exactly."""
    return F.when(stage == WON, 1).when(stage == LOST, 0)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clip_at_zero(number: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(number < 0, 0).otherwise(number)


def clipped_log(number: Column) -> Column:
    """Compute ``ln(1 + max(x, 0))`` to reduce the skew of long-tailed size features."""
    return F.log1p(clip_at_zero(number))


def offset_ratio(amount: Column, size: Column) -> Column:
    """Compute ``amount / (size + 1)``, returning null on division by zero or overflow."""
    return finite_or_null(F.try_divide(amount, size.cast("double") + 1))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``, clipped at 0 and time zone agnostic."""
    return clip_at_zero(F.extract(F.lit("DAY"), end - start)).cast("bigint")


def calendar_parts(timestamp: Column, prefix: str) -> dict[str, Column]:
    """Extract the year, month, quarter and day of week (Monday is 0)."""
    return {
        f"{prefix}_year": F.year(timestamp),
        f"{prefix}_month": F.month(timestamp),
        f"{prefix}_quarter": F.quarter(timestamp),
        f"{prefix}_dow": F.weekday(timestamp),
    }


def smoothed_rate(wins: Column, trials: Column, prior: Column, weight: int) -> Column:
    """Compute a win rate smoothed towards ``prior``, using ``weight`` as the pseudo-count.

    This is the target encoding of Micci-Barreca, SIGKDD Explorations 3(1), 2001.
    """
    return (wins + prior * weight) / (trials + weight)


def to_cents(money: Column) -> Column:
    """Convert an amount to cents as a double for summing. Null and non-finite amounts become 0.

    Doubles add whole cents exactly, so totals do not depend on row order. Fractional cents are
    preserved.
    """
    rounded_cents = F.rint(money * 100)
    cents = F.when(rounded_cents / 100 == money, rounded_cents).otherwise(money * 100)
    return F.when(F.abs(money) < math.inf, cents).otherwise(0.0)


def from_cents(cents: Column) -> Column:
    """Convert a sum of :func:`to_cents` values back to currency units."""
    return cents / 100
