"""Business parameters for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Default run date: the last day of the feed archive.
ARCHIVE_DAY = date(2026, 9, 20)
# Date of the archive's first extracts.
FIRST_ARCHIVE_DAY = date(2026, 8, 30)
FIRST_CALENDAR_DAY = date(2026, 1, 1)


@dataclass(frozen=True)
class RateCard:
    """Hourly rates by role. The first tier with a keyword in the role applies; matching is case-sensitive."""

    # Role keywords and their hourly rate, in order of precedence.
    tiers: tuple[tuple[tuple[str, ...], float], ...] = (
        (("Senior", "Lead"), 95.0),
        (("Engineer", "Developer"), 80.0),
        (("Designer",), 75.0),
        (("QA",), 65.0),
    )
    # Fallback rate for unmatched roles and unknown users.
    base_rate: float = 70.0


@dataclass(frozen=True)
class Settings:
    """Run settings, with a single run date and timestamp to keep all output tables consistent.

    Attributes:
        today: Run date, also used as the snapshot date. Time entries dated after it are rejected.
        started_at: Timestamp written to every audit column in the run.
        rate_card: Hourly rates used to compute the cost of all logged hours.
        first_calendar_day: Start date of the weekly reports and the invoice ledger.
        last_calendar_day: End date of those reports. Defaults to the end of the year containing ``today``.
        quarantine_undecided: Quarantine records whose validation evaluates to null instead of dropping them.
    """

    today: date = ARCHIVE_DAY
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    rate_card: RateCard = RateCard()
    first_calendar_day: date = FIRST_CALENDAR_DAY
    last_calendar_day: date | None = None
    quarantine_undecided: bool = False

    @property
    def calendar_range(self) -> tuple[date, date]:
        """First and last day of the reporting calendar."""
        end_year = max(self.today, self.first_calendar_day).year
        return self.first_calendar_day, self.last_calendar_day or date(end_year, 12, 31)
