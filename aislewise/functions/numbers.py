"""Numeric helpers for missing values, exact fractions and dates."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.sql import quoted

SECONDS_PER_DAY = 86_400


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.expr(
        f"if(abs({quoted(col_name)}) < double('inf'), {quoted(col_name)}, null)"
    )


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction, removing floating-point error: 0.07 becomes exactly 7/100."""
    return Fraction(threshold).limit_denominator(10**9)


def inclusive_range(start: float, end: float, step: float) -> list[float]:
    """Return values from ``start`` to ``end`` inclusive, without accumulating floating-point error."""
    if step <= 0 or end < start:
        raise ValueError(
            "A range needs a positive step, and an end that is not below its start"
        )
    start, end, step = map(as_fraction, (start, end, step))
    return [float(start + i * step) for i in range((end - start) // step + 1)]


def to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products of counts do not overflow or lose precision."""
    return F.col(count_col).cast("decimal(18,0)")


def ratio_meets_threshold(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    """Check ``numerator / denominator >= threshold``, cross-multiplying to avoid division."""
    min_ratio = as_fraction(threshold)
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def precise_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide counts to 25 decimal places, enough to distinguish any two ratios with denominators up to 10^12."""
    return F.try_divide(
        numerator.cast("decimal(38,25)"), denominator.cast("decimal(13,0)")
    )


def uniform_hash(key_col: str, seed: int) -> Column:
    """Hash the key to a uniform value in (0, 1). The result is deterministic, so it is stable across task retries."""
    return F.expr(
        f"(shiftrightunsigned(xxhash64({quoted(key_col)}, {int(seed)}), 12) + 0.5D) / pow(2, 52)"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
