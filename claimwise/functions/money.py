"""Money and rate arithmetic that is exact regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# A billed amount is a decimal number: optional sign, digits, optional fraction and
# optional exponent, with spaces around it allowed.
AMOUNT = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
AMOUNT_PATTERN = rf"^{AMOUNT}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_amount(c: Column | str) -> Column:
    """True when the text, without surrounding spaces, is a decimal number."""
    return F.coalesce(F.trim(_col(c)).rlike(AMOUNT_PATTERN), F.lit(False))


def to_money(c: Column | str) -> Column:
    """Parse an amount to cents, rounding half away from zero; anything else is 0.00.

    Negative amounts (adjustments) are kept. A number too large for the money type
    also becomes 0.00.
    """
    t = F.trim(_col(c))
    parsed = F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY))
    return F.coalesce(parsed, F.lit(0).cast(MONEY))


def _div(a: Column, b: Column) -> Column:
    """Integral division, truncating towards zero, on whole numbers of any size."""
    return F.call_function("div", a, b)


def rate_pct(numerator: Column | str, denominator: Column | str, digits: int = 1) -> Column:
    """100 * numerator / denominator, rounded half away from zero to `digits` places.

    Computed on whole numbers, so it is exact for any count; both inputs must be
    non-negative. Null when the denominator is 0.
    """
    n, d = _col(numerator).cast("decimal(38,0)"), _col(denominator).cast("decimal(38,0)")
    scale = 10 ** digits
    q = _div(n * (200 * scale) + d, d * 2)
    return F.when(d != 0, q.cast("double") / float(scale))


def money_share_pct(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """100 * part / whole for money values of any sign, rounded half away from zero.

    Both are turned into whole cents first, so the result is exact. Null when the
    whole is 0.
    """
    n = (_col(part) * 100).cast("decimal(38,0)")
    d = (_col(whole) * 100).cast("decimal(38,0)")
    scale = 10 ** digits
    q = _div(F.abs(n) * (200 * scale) + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / float(scale))


def mean_cents(total: Column | str, count: Column | str) -> Column:
    """Exact mean of money values to cents, rounding half away from zero.

    `total` is the exact decimal sum and `count` the number of values.
    """
    cents = (_col(total) * 100).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    q = _div(F.abs(cents) * 2 + n, n * 2).cast("decimal(38,0)")
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(n != 0, (signed / 100).cast(MONEY_TOTAL))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero (SQL ROUND semantics)."""
    return F.round(_col(c), digits)
