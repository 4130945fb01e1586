"""Date ranges and calendar quarters used as job parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_quarter(day: date, shift: int = 0) -> date:
    """Return the first day of the quarter containing ``day``, offset by ``shift`` quarters."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 + shift, 4)
    return date(year, quarter * 3 + 1, 1)


def last_of_quarter(day: date, shift: int = 0) -> date:
    """Return the last day of the quarter containing ``day``, offset by ``shift`` quarters."""
    return first_of_quarter(day, shift + 1) - timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``begin`` to ``end``. ``None`` leaves that side unbounded."""

    begin: date | None = None
    end: date | None = None

    @classmethod
    def quarter_of(cls, day: date, shift: int = 0) -> Period:
        """Return the calendar quarter containing ``day``, offset by ``shift`` quarters."""
        return cls(first_of_quarter(day, shift), last_of_quarter(day, shift))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2014-03-01..2014-06-15``. Either date may be left out."""
        begin, separator, end = text.partition("..")
        if not separator:
            raise ValueError(f"a period is written BEGIN..END, got {text!r}")
        return cls(
            *(date.fromisoformat(bound) if bound else None for bound in (begin, end))
        )

    def __str__(self) -> str:
        return f"{self.begin or ''}..{self.end or ''}"

    def __contains__(self, day: date) -> bool:
        return (self.begin or date.min) <= day <= (self.end or date.max)

    def contains(self, column: str) -> Column:
        """Return a predicate that is true when the date in ``column`` is within the period."""
        predicate = F.col(column).isNotNull()
        if self.begin:
            predicate &= F.col(column) >= self.begin
        if self.end:
            predicate &= F.col(column) <= self.end
        return predicate

    def whole_quarters(self, shift: int = 0) -> Period:
        """Return the period expanded to quarter boundaries, then offset by ``shift`` quarters."""
        return Period(
            self.begin and first_of_quarter(self.begin, shift),
            self.end and last_of_quarter(self.end, shift),
        )

    def with_history(self) -> Period:
        """Return the period's full quarters plus the one-quarter lookback its terms depend on."""
        return Period(self.whole_quarters(shift=-1).begin, self.whole_quarters().end)

    def bounds(self) -> tuple[date, date]:
        """Return the validated bounds, for jobs that enumerate the period's days or months."""
        if not (self.begin and self.end and self.begin <= self.end):
            raise ValueError(
                f"a period with a begin and an end not before it is needed: {self}"
            )
        return self.begin, self.end
