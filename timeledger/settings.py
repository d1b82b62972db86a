"""Run settings: the fixed clock, report zone and sync window of one run.

Nothing in the library reads the wall clock or the machine's zone. A run
fixes ``as_of`` once, so replaying the same input gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunSettings:
    """Parameters shared by the sync and the reports of one run.

    as_of:       the single clock value of the run (audit columns, defaults).
    centre:      centre day of the sync window.
    radius_days: the window covers centre - radius .. centre + radius, inclusive.
    report_tz:   IANA zone in which reports show local days and times.
    default_tz:  zone for mailboxes whose Windows zone cannot be resolved.
    """

    as_of: dt.datetime = dt.datetime(2026, 1, 12, 7, 0, 0)
    centre: dt.date = dt.date(2026, 1, 12)
    radius_days: int = 90
    report_tz: str = "Europe/Amsterdam"
    default_tz: str = "UTC"

    def __post_init__(self) -> None:
        if self.radius_days < 0:
            raise ValueError("radius_days must not be negative")

    @property
    def first_day(self) -> dt.date:
        return self.centre - dt.timedelta(days=self.radius_days)

    @property
    def last_day(self) -> dt.date:
        return self.centre + dt.timedelta(days=self.radius_days)

    def with_centre(self, centre: dt.date) -> "RunSettings":
        return replace(self, centre=centre)


# Settings of the landed batch of 2026-01-12 (pages landed 05:20-06:40 UTC).
DEFAULT_RUN = RunSettings()


def parse_day(text: str | None, settings: RunSettings = DEFAULT_RUN) -> dt.date:
    """Parse a ``YYYY-MM-DD`` argument; no text means the day of ``as_of``."""
    if text is None:
        return settings.as_of.date()
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"Invalid date {text!r}: expected YYYY-MM-DD") from exc
