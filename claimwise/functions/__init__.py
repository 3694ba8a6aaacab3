"""Column functions: each takes and returns Spark Columns, so plans stay JVM-side."""

from claimwise.functions.dates import (
    date_key, day_name, month_name, parse_iso_date, require_iso_date,
)
from claimwise.functions.money import (
    MONEY, MONEY_TOTAL, is_amount, mean_cents, money_share_pct, rate_pct, to_money,
)
from claimwise.functions.text import (
    MISSING_TOKENS, REASON_CATEGORIES, fill_missing, is_missing, normalize_status,
    null_if_missing, reason_category, strip_unicode, title_case,
)

__all__ = [
    "MISSING_TOKENS", "MONEY", "MONEY_TOTAL", "date_key", "day_name", "fill_missing",
    "is_amount", "is_missing", "mean_cents", "money_share_pct", "month_name",
    "normalize_status", "REASON_CATEGORIES", "reason_category",
    "null_if_missing", "parse_iso_date", "rate_pct", "require_iso_date",
    "strip_unicode", "title_case", "to_money",
]
