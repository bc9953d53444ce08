"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.text import null_if_missing, strip

# A trailing clock time that date parsing drops: 24 hours, or 12 hours with AM or PM; seconds are optional.
_MINUTES = r":[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_TIME_SUFFIX = rf"(?:[ T]+(?:(?:[01]?[0-9]|2[0-3]){_MINUTES}|(?:0?[1-9]|1[0-2]){_MINUTES}\s*[AaPp][Mm]))?"

# Month texts of the rate files: short or long English month name and year,
# month-first numeric dates and ISO dates; each gated by a shape.
MONTH_FORMATS = (
    (r"^\p{L}+ [0-9]{4}$", "MMM yyyy"),
    (r"^\p{L}+ [0-9]{4}$", "MMMM yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
)

# Registry dates: month-first numeric, ISO and compact ISO; each gated by a
# shape so a format cannot read another format's text.
DATE_FORMATS = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _without_time(s: Column) -> Column:
    """Only a text with a colon can end in a time; the others are spared the search for one."""
    return F.when(s.contains(":"), F.regexp_extract(s, r"^(.*?)" + _TIME_SUFFIX + "$", 1)).otherwise(s)


def prepare_month(c: Column | str) -> Column:
    """Month text stripped and without a trailing time: the input ``month_start`` parses."""
    return _without_time(strip(_col(c)))


def prepare_date(c: Column | str) -> Column:
    """Date text with missing tokens nulled, stripped and without a time: the input ``lenient_date`` parses."""
    return _without_time(strip(null_if_missing(_col(c))))


def month_start(c: Column | str, formats: tuple[tuple[str, str], ...] = MONTH_FORMATS, prepared: bool = False) -> Column:
    """First day of the month of a month text; NULL when no format reads it.

    With ``prepared=True`` the input is already ``prepare_month`` text, which
    lets a pipeline compute the normalisation once in an earlier projection.
    """
    s = _col(c) if prepared else prepare_month(c)
    parsed = F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, fmt)) for shape, fmt in formats])
    return F.trunc(parsed, "month")


def lenient_date(c: Column | str, formats: tuple[tuple[str, str], ...] = DATE_FORMATS, prepared: bool = False) -> Column:
    """Text to date, dropping any time; impossible, blank or malformed text gives NULL.

    With ``prepared=True`` the input is already ``prepare_date`` text.
    """
    s = _col(c) if prepared else prepare_date(c)
    return F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, fmt)) for shape, fmt in formats])


def days_in_month(c: Column | str) -> Column:
    """Number of days in the calendar month of a date, leap years included."""
    return F.dayofmonth(F.last_day(_col(c)))


def rate_to_monthly_volume(rate: Column | str, period_month: Column | str) -> Column:
    """Daily rate in thousands (or millions) to a monthly volume: ``rate * 1000 * days``."""
    return _col(rate) * F.lit(1000.0) * days_in_month(period_month)


def shift_months(c: Column | str, months: int) -> Column:
    """The same day ``months`` calendar months later (negative for earlier)."""
    return F.add_months(_col(c), months)
