"""Exceptions for expected job failures."""

from __future__ import annotations

from pyspark.sql import DataFrame


class CaseloadError(Exception):
    """Base exception for job failures caused by the input, target or configuration."""


class MissingInputError(CaseloadError, FileNotFoundError):
    """An input path does not exist or has no published version."""


class TargetNotEmptyError(CaseloadError):
    """A load would overwrite existing rows, but ``replace`` was not set."""


class InputRejectedError(CaseloadError):
    """A job rejected its input and published nothing. ``refused_files`` is the number of rejected files.

    ``files`` has one row per ``file_id``, with its status for a load or its rejection reason otherwise.
    """

    def __init__(
        self, message: str, refused_files: int = 0, files: DataFrame | None = None
    ) -> None:
        super().__init__(message)
        self.refused_files = refused_files
        self.files = files


class NoRowsLoadedError(InputRejectedError):
    """A load had no rows to write to its target."""


class SplitOutput(CaseloadError):
    """A single directory was requested, but the output spans multiple versions."""


class ColumnMismatchError(CaseloadError):
    """A table's columns do not match what downstream consumers expect."""


class ChecksFailedError(CaseloadError):
    """Data quality checks failed, so the data must not be published."""
