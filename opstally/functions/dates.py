"""Date and timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_sub,
    dayofmonth,
    expr,
    greatest,
    lit,
    lpad,
    month,
    monthname,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_millis,
    when,
    year,
)

from opstally.functions.basics import ColumnOrName, to_column
from opstally.periods import DATE_INPUT_PATTERN

_PADDED_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
_SECONDS_PER_DAY = 86_400


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO 8601 string, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc))


def _to_utc_ntz(moment: ColumnOrName) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(moment), epoch)


def utc_date(moment: ColumnOrName) -> Column:
    return _to_utc_ntz(moment).cast("date")


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp at 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def iso_timestamp(moment: ColumnOrName) -> Column:
    """Format a timestamp in UTC, truncated to milliseconds, e.g. ``2025-05-18T09:05:03.120Z``."""
    seconds = translate(substring(_to_utc_ntz(moment).cast("string"), 1, 19), " ", "T")
    millis = lpad(pmod(unix_millis(moment), lit(1000)).cast("string"), 3, "0")
    return concat(seconds, lit("."), millis, lit("Z"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format produced by ``iso_timestamp``; null if invalid."""
    text = to_column(text)
    return when(
        text.rlike(rf"\A(?!0000){_PADDED_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.try_cast("timestamp"),
    )


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(to_column(date).cast("string"), 1, 7)


def format_short_month(date: ColumnOrName) -> Column:
    """Format a date as an abbreviated month and year, e.g. ``Nov 2024``."""
    return concat(monthname(date), lit(" "), substring(month_label(date), 1, 4))


def _parse_date_matching(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("date"))


def parse_padded_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return _parse_date_matching(to_column(text), _PADDED_DATE_PATTERN)


def typed_date(text: ColumnOrName) -> Column:
    """Parse a user-entered date. Zero padding is optional and non-ASCII characters are ignored."""
    return _parse_date_matching(
        regexp_replace(text, r"[^\x00-\x7F]", ""), DATE_INPUT_PATTERN
    )


def _month_difference(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring days, with a minimum of 1."""
    return greatest(_month_difference(start, end), lit(1))


def whole_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full months between two dates, clamping to the last day of shorter months."""
    months = _month_difference(start, end)
    return months - (add_months(start, months) > to_column(end)).cast("int")


def filing_day(end: ColumnOrName) -> Column:
    """Return a window's end date for display and filing, moved back a day if it is the 1st."""
    return date_sub(end, (dayofmonth(end) == 1).cast("int"))
