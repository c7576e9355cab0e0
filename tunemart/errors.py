"""Exceptions raised when a job's input or output fails validation."""

from collections.abc import Iterable


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"Input lacks required columns: {', '.join(self.columns)}")


class CheckFailedError(RuntimeError):
    """Raised when a data quality gate fails. ``checks`` lists every failed check."""

    def __init__(self, subject: str, checks: Iterable[str]):
        self.checks = sorted(checks)
        super().__init__(f"Checks failed for {subject}: {', '.join(self.checks)}")
