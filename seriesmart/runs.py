"""Run identifiers and the year ranges that a run can request from a source."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

# Source limits: the earliest available year and the maximum difference between a request's start and end years.
FIRST_YEAR = 1990
MAX_YEARS_AFTER_START = 10


@dataclass(frozen=True)
class Run:
    """A single job execution. Jobs never read the system clock, and runs are idempotent.

    When a run fetches its datasets one at a time, `scope` identifies what each load covers.
    """

    run_id: int
    time: datetime
    scope: str = ""

    def __post_init__(self) -> None:
        if self.time.tzinfo is None:
            raise ValueError("a run's time needs a time zone")

    @classmethod
    def at(cls, time: datetime) -> "Run":
        """Create a run whose ID is its formatted UTC timestamp, such as 20240501000000."""
        return cls(int(time.astimezone(UTC).strftime("%Y%m%d%H%M%S")), time)

    @classmethod
    def from_json(cls, payload: dict) -> "Run":
        return cls(
            payload["run_id"],
            datetime.fromisoformat(payload["time"]),
            payload.get("scope", ""),
        )

    def to_json(self) -> dict:
        return {
            "run_id": self.run_id,
            "time": self.time.isoformat(),
            "scope": self.scope,
        }

    @property
    def today(self) -> date:
        return self.time.astimezone(UTC).date()


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years from `start` to `end`."""

    start: int
    end: int

    @classmethod
    def permitted(
        cls, today: date, start: int | None = None, end: int | None = None
    ) -> "YearRange":
        """Validate a year range and truncate it to the request limit. Defaults to last year through this year."""
        start = today.year - 1 if start is None else start
        end = today.year if end is None else end
        if not FIRST_YEAR <= start < today.year:
            raise ValueError(
                f"start year {start} is not from {FIRST_YEAR} to {today.year - 1}"
            )
        if not FIRST_YEAR <= end <= today.year:
            raise ValueError(f"end year {end} is not from {FIRST_YEAR} to {today.year}")
        if start > end:
            raise ValueError(f"start year {start} is after end year {end}")
        return cls(start, end).windows()[0]

    def windows(self) -> list["YearRange"]:
        """Split the range into consecutive windows that each fit in one request."""
        start_years = range(self.start, self.end + 1, MAX_YEARS_AFTER_START + 1)
        return [
            YearRange(start, min(start + MAX_YEARS_AFTER_START, self.end))
            for start in start_years
        ]
