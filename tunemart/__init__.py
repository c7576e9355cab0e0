"""Spark pipelines that clean music event logs and build preference state and dashboard marts."""

from tunemart.errors import CheckFailedError, MissingColumnsError
from tunemart.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "CheckFailedError", "MissingColumnsError", "Rules"]
