"""Validation results that jobs use to decide whether to continue."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from caseload.errors import ChecksFailedError
from caseload.frames import create_literal_df
from caseload.names import FAIL, PASS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Verdict:
    """Check results for a ``subject``, one row per check, as both collected ``rows`` and a ``table`` DataFrame."""

    subject: str
    rows: list[Row]
    table: DataFrame

    @property
    def failures(self) -> list[Row]:
        return [row for row in self.rows if row["status"] != PASS]

    @property
    def passed_count(self) -> int:
        return len(self.rows) - len(self.failures)

    @property
    def status(self) -> str:
        return FAIL if self.failures else PASS

    def __str__(self) -> str:
        return f"{self.subject}: {self.passed_count} of {len(self.rows)} checks passed"

    def raise_on_failure(self) -> None:
        if self.failures:
            raise ChecksFailedError(str(self))


def evaluate_checks(checks_df: DataFrame, subject: str) -> Verdict:
    """Collect check results (one row with a ``status`` per check) and log a summary, as a warning if any fail."""
    rows = sorted(checks_df.collect(), key=lambda row: tuple(map(str, row)))
    result = Verdict(
        subject,
        rows,
        create_literal_df(checks_df.sparkSession, dict(checks_df.dtypes), rows),
    )
    log.log(logging.WARNING if result.failures else logging.INFO, "%s", result)
    return result
