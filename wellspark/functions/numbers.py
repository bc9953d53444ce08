"""Number parsing and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.text import null_if_missing, strip

# Optional sign, digits with an optional point (digits on at least one side), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity spelled as inf or infinity, any case, optional sign.
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prepare_number(c: Column | str) -> Column:
    """Number text with missing tokens nulled and stripped: the input ``lenient_double`` parses."""
    return strip(null_if_missing(_col(c)))


def lenient_double(c: Column | str, prepared: bool = False) -> Column:
    """Text to double; anything that is not a plain decimal number gives NULL.

    Infinities are kept (they fail range checks later). NaN, comma decimals,
    ``1_000``, ``1d``, hexadecimal and words give NULL. With
    ``prepared=True`` the input is already ``prepare_number`` text.
    """
    s = _col(c) if prepared else prepare_number(c)
    negative = s.startswith("-")
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))
        .when(s.rlike(INFINITY_PATTERN), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``DECIMAL_PATTERN``)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Float division that is NULL when the divisor is 0 or NULL, never an error or infinity."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)


def change(current: Column | str, previous: Column | str) -> Column:
    """``current - previous``; NULL when either side is NULL."""
    return _col(current) - _col(previous)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """``100 * (current - previous) / previous``; NULL when previous is NULL or 0."""
    prev = _col(previous)
    return F.when(prev != 0, F.lit(100.0) * (_col(current) - prev) / prev)
