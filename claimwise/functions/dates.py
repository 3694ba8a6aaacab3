"""Calendar helpers: strict ISO date parsing and date-dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """The date written yyyy-MM-dd, or null when the text is not a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def require_iso_date(c: Column | str, what: str = "date") -> Column:
    """Like parse_iso_date, but a missing or malformed value fails the query."""
    c = _col(c)
    message = F.concat(F.lit(f"invalid {what}: "), F.coalesce(c, F.lit("<null>")))
    return F.coalesce(parse_iso_date(c), F.raise_error(message).cast("date"))


def date_key(d: Column | str) -> Column:
    """Integer key yyyymmdd of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column | str) -> Column:
    """English month name in full, e.g. 'January'."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """English weekday name in full, e.g. 'Monday'."""
    return F.date_format(_col(d), "EEEE")
