"""Date parsing and date ranges for cost reports."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

DEFAULT_START = "2024-11-01"
DEFAULT_END = "2025-05-01"
DEFAULT_MONTHS = 6
MAX_RECOMMENDED_MONTHS = 12

# User-supplied date: a four-digit year, then month and day with optional zero padding.
DATE_INPUT_PATTERN = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def parse_day(value: str | date, name: str = "date") -> date:
    """Parse a user-supplied date, ignoring non-ASCII characters often added by copy-paste."""
    match = re.fullmatch(
        DATE_INPUT_PATTERN, str(value).encode("ascii", "ignore").decode()
    )
    if not match:
        raise ValueError(f"Invalid {name} {value!r}: expected YYYY-MM-DD")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"Invalid {name} {value!r}: {error}") from None


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def _month_difference(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


@dataclass(frozen=True)
class ReportWindow:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError(
                f"The start date {self.start} must precede the end date {self.end}"
            )

    @classmethod
    def parse(cls, start: str | date, end: str | date) -> ReportWindow:
        return cls(parse_day(start, "start date"), parse_day(end, "end date"))

    @classmethod
    def up_to(
        cls,
        as_of: str | date,
        start: str | date | None = None,
        end: str | date | None = None,
    ) -> ReportWindow:
        """Parse a window whose missing bounds default to the six months before ``as_of``."""
        as_of_date = parse_day(as_of, "as-of date")
        return cls.parse(
            add_months(as_of_date, -DEFAULT_MONTHS) if start is None else start,
            as_of_date if end is None else end,
        )

    @property
    def label(self) -> str:
        return f"{self.start}_to_{self.end}"

    @property
    def months(self) -> list[date]:
        """The first day of every calendar month that overlaps the window."""
        count = _month_difference(self.start, self.end - timedelta(days=1)) + 1
        return [
            add_months(self.start.replace(day=1), offset) for offset in range(count)
        ]

    @property
    def calendar_months(self) -> int:
        """The difference in calendar months, ignoring the day of month, with a minimum of 1."""
        return max(1, _month_difference(self.start, self.end))

    @property
    def whole_months(self) -> int:
        """The number of complete months between ``start`` and ``end``."""
        months = _month_difference(self.start, self.end)
        return months - (add_months(self.start, months) > self.end)

    @property
    def filing_day(self) -> date:
        """The date used for the output folder: ``end``, or the previous day if ``end`` is a 1st."""
        return self.end - timedelta(days=1) if self.end.day == 1 else self.end

    @property
    def filing_folder(self) -> str:
        return f"{self.filing_day:%Y/%m}"
