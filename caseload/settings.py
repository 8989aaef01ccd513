"""Reporting settings: the analysis window and volume thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Below this many complaints a company's rates are too noisy to compare.
COMPANY_MIN_VOLUME = 100

# Minimum yearly volumes for an issue to be labelled high or moderate.
HIGH_ISSUE_VOLUME = 10_000
MODERATE_ISSUE_VOLUME = 1_000


@dataclass(frozen=True)
class AnalysisWindow:
    """The range of received dates to analyse, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"The analysis window must end after it starts: {self.start} to {self.end}"
            )

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days

    @property
    def month_count(self) -> int:
        return (
            12 * (self.last_day.year - self.start.year)
            + self.last_day.month
            - self.start.month
            + 1
        )

    @property
    def years(self) -> list[int]:
        return list(range(self.start.year, self.last_day.year + 1))


# Complete calendar years only: a partial year would distort year-over-year comparisons.
DEFAULT_WINDOW = AnalysisWindow(date(2023, 1, 1), date(2026, 1, 1))
