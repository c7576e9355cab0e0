"""Data quality gates that fail a job. Only the check results are collected to the driver."""

from pyspark.sql import DataFrame

from tunemart.errors import CheckFailedError
from tunemart.operators import invariants
from tunemart.operators.profiling import timestamp_profile
from tunemart.rules import DEFAULT_RULES, Rules


def get_failed_checks(checks_df: DataFrame) -> list[str]:
    """Return the names of the failed checks in a table of check results."""
    return [row["check"] for row in checks_df.collect() if not row["passed"]]


def require_aligned_timestamps(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Raise if any timestamp is not aligned to the tick interval, which would invalidate the bins."""
    check_name = "timestamps_not_aligned_to_5s"
    raise_if_failed(
        "the raw log",
        [check_name] if timestamp_profile(raw_df, rules).first()[check_name] else [],
    )


def require_clean_layer(
    clean_df: DataFrame, bins_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Raise if the clean layer has duplicates, bot rows, oversized bins or invalid played times."""
    metrics = invariants.validate_clean(clean_df, bins_df, rules).first()
    failed_checks = [name for name in invariants.CLEAN_LAYER_CHECKS if metrics[name]]
    if (metrics["max_events_in_bin"] or 0) > rules.bot_threshold:
        failed_checks.append("max_events_in_bin")
    raise_if_failed("the clean layer", failed_checks)


def require_alternating_states(transitions_df: DataFrame) -> None:
    """Raise if the transition log has consecutive identical states or duplicate keys."""
    metrics = invariants.validate_transitions(transitions_df).first()
    raise_if_failed(
        "the transitions",
        [name for name in invariants.TRANSITION_CHECKS if metrics[name]],
    )


def raise_if_failed(subject: str, failed_checks: list[str]) -> None:
    """Raise ``CheckFailedError`` if ``failed_checks`` is not empty."""
    if failed_checks:
        raise CheckFailedError(subject, failed_checks)
