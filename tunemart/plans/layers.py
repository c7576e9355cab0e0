"""Jobs that build and write the enriched, clean and state layers from a raw log.

Layers with invariants follow write-audit-publish: they are staged, validated as written, and
published only if validation passes.
"""

from pyspark.sql import DataFrame

from tunemart.concurrency import run_concurrently
from tunemart.frames import merge_summaries
from tunemart.operators import audit, cleaning, enrichment, preferences, quality
from tunemart.operators.playback import count_listens_by_length, length_p99, long_limit
from tunemart.plans import gates
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.sources import tables
from tunemart.sources.scratch import materialize, scratch_scope
from tunemart.sources.store import TableStore


def build_enriched_layer(
    store: TableStore,
    raw_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    valid_df: DataFrame | None = None,
) -> DataFrame:
    """Publish and return the deduplicated events with their flags; publish flagged rows separately.

    ``valid_df`` is passed through to ``enrich_events``.
    """
    enriched_df = store.publish(
        tables.ENRICHED, enrichment.enrich_events(raw_df, rules, valid_df)
    )
    store.publish(tables.ROW_ANOMALIES, enrichment.row_anomalies(enriched_df))
    return enriched_df


def build_anomaly_summary(
    store: TableStore,
    raw_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    enriched_df: DataFrame | None = None,
) -> DataFrame:
    """Publish the results of all quality checks. A stored ``enriched_df`` avoids recomputation."""
    return store.publish(
        tables.ANOMALY_SUMMARY, quality.anomaly_summary(raw_df, rules, enriched_df)
    )


@scratch_scope()
def build_clean_layer(
    store: TableStore,
    raw_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by_week: bool = False,
    audited: bool = True,
    precomputed_log: cleaning.BinnedLog | None = None,
) -> DataFrame:
    """Publish the velocity bins and the clean layer, and return the clean layer.

    ``by_week`` partitions both tables by week and also writes the log statistics that their flags
    depend on. This costs a shuffle now, but lets later merges process only the affected weeks. If
    ``audited`` is true, the layer must pass its quality gate and is published with its control
    totals. Pass ``precomputed_log`` to reuse a binned log that has already been computed.
    """
    bins_table, clean_table = tables.VELOCITY_BINS, tables.CLEAN
    if by_week:
        bins_table, clean_table = bins_table.by_week(), clean_table.by_week()
    write_stats = by_week or any(map(store.exists, tables.LOG_STATS_TABLES))
    # Share a single scan of the log between the track length limit and the control totals.
    counts_df = (
        materialize(audit.count_rows_by_validity(raw_df, rules))
        if audited and not write_stats
        else None
    )

    def compute_length_limit() -> int | None:
        if write_stats:
            return long_limit(
                store.stage(
                    tables.TRACK_LENGTH_COUNTS, count_listens_by_length(raw_df)
                ),
                rules,
            )
        if counts_df is not None:
            return length_p99(counts_df, rules, copies=counts_df["count"])
        return length_p99(raw_df, rules)

    binned_log, length_limit = run_concurrently(
        store.spark,
        lambda: precomputed_log or cleaning.build_binned_log(raw_df, rules).computed(),
        compute_length_limit,
    )
    bot_bins_df = binned_log.bins().filter("is_bot_session")
    if audited:
        # Bot user detection and the quality gate need only this small subset of the bins.
        bot_bins_df = materialize(bot_bins_df)

    def stage_clean() -> DataFrame:
        log_stats = cleaning.LogStats(cleaning.bot_users(bot_bins_df), length_limit)
        if write_stats:
            store.stage(tables.SUSPECTED_BOTS, log_stats.suspects)
        return store.stage(
            clean_table,
            cleaning.finish_clean_layer(binned_log.clean_rows(), log_stats, rules),
        )

    def stage_bins() -> DataFrame:
        return store.stage(bins_table, binned_log.bins())

    clean_df, bins_df = run_concurrently(store.spark, stage_clean, stage_bins)
    if audited:
        summary_df = audit.cleaning_summary(raw_df, bins_df, rules, counts_df)
        run_concurrently(
            store.spark,
            lambda: gates.require_clean_layer(clean_df, bot_bins_df, rules),
            lambda: store.stage(tables.CLEANING_SUMMARY, summary_df),
        )
        store.commit(tables.CLEANING_SUMMARY)
    store.commit(
        bins_table, clean_table, *(tables.LOG_STATS_TABLES if write_stats else ())
    )
    return store.read(clean_table)


@scratch_scope()
def build_preference_state(
    store: TableStore, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish transitions and both snapshots from the stored clean layer; return the transitions."""
    clean_df = store.read(tables.CLEAN)
    transitions_df = store.stage(
        tables.TRANSITIONS, preferences.state_transitions(clean_df, rules)
    )
    run_concurrently(
        store.spark,
        lambda: gates.require_alternating_states(transitions_df),
        lambda: store.stage(
            tables.STATE_DAILY, preferences.state_snapshot_daily(transitions_df)
        ),
        lambda: store.stage(
            tables.STATE_LATEST, preferences.state_snapshot_latest(transitions_df)
        ),
    )
    store.commit(tables.TRANSITIONS, tables.STATE_DAILY, tables.STATE_LATEST)
    return store.read(tables.TRANSITIONS)


def build_cleaning_ledger(
    store: TableStore, raw_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Quarantine the rows that cleaning removes, with reasons, and return a daily reconciliation."""
    removed_df = store.publish(
        tables.QUARANTINED_ROWS, audit.find_removed_rows(raw_df, rules)
    )
    return audit.cleaning_ledger(raw_df, removed_df, rules)


def profile_layers(store: TableStore) -> DataFrame:
    """Return a single row with the control totals of the stored layers."""
    state_tables = (tables.TRANSITIONS, tables.STATE_DAILY, tables.STATE_LATEST)
    return merge_summaries(
        audit.enriched_profile(store.read(tables.ENRICHED)),
        audit.velocity_profile(store.read(tables.VELOCITY_BINS)),
        audit.clean_profile(store.read(tables.CLEAN)),
        audit.state_profile(*(store.read(table) for table in state_tables)),
    )
