"""The date range covered by the daily tables."""

import os
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The earliest date in the daily tables.
HISTORY_START_DATE = date(2019, 1, 14)

# A scheduler sets this environment variable to override the run date when rerunning a past day.
TODAY_ENV_VAR = "LEDGERLOOM_TODAY"


def today() -> date:
    """Return the run date: the environment override if set, otherwise the current UTC date."""
    date_override = os.environ.get(TODAY_ENV_VAR)
    return (
        date.fromisoformat(date_override) if date_override else datetime.now(UTC).date()
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``. Defaults to all history through today."""

    first_day: date = HISTORY_START_DATE
    last_day: date = field(default_factory=today)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def contains(self, column: str) -> Column:
        """Return a predicate that is true when the date in ``column`` falls within this period."""
        return F.col(column).between(self.first_day, self.last_day)
