"""Date range utilities and the default date ranges for jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col


def parse_day(text: str) -> date:
    """Parse a ``yyyyMMdd`` date string."""
    if len(text) != 8:
        raise ValueError(f"A day is written as yyyyMMdd, not as {text!r}")
    return datetime.strptime(text, "%Y%m%d").date()


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``, both in ``yyyyMMdd`` format."""

    start: str
    end: str

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of_day(cls, day: str) -> Period:
        return cls(day, day)

    @property
    def first_day(self) -> date:
        return parse_day(self.start)

    @property
    def last_day(self) -> date:
        return parse_day(self.end)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def covers(self, column: str) -> Column:
        """Return a predicate that checks whether ``column`` is within the range.

        Compares raw ``yyyyMMdd`` strings to allow partition pruning and row group skipping.
        """
        return col(column).between(self.start, self.end)


# Default analysis windows.
REPORT_DAY = "20170801"
TRAINING_YEAR = Period("20160801", "20170731")
FIRST_QUARTER = Period("20170101", "20170331")
PURCHASE_MONTH = Period("20170701", "20170731")
VISITOR_WINDOW = Period("20170701", "20170801")

# Out-of-time scoring ranges, covering all dates after each training window.
AFTER_TRAINING_YEAR = AFTER_PURCHASE_MONTH = Period("20170801", "99991231")
AFTER_FIRST_QUARTER = Period("20170401", "99991231")
