"""Test the structure of the physical plans, which determines whether a query scales."""

import re

import pytest

from tunemart import Rules
from tunemart.operators import audit, cleaning, invariants, marts, preferences
from tunemart.queries import inputs
from tunemart.queries.catalogue import QUERIES
from tunemart.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|Single)", plan))


def test_cleaning_uses_one_scan_one_shuffle_and_one_sort(spark, small_dir, plan_of):
    plan = plan_of(inputs.clean(spark, small_dir))
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("Sort [")) == (
        1,
        1,
        1,
    )
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("state_bins", 1),
        ("state_transitions", 2),
        ("velocity_profile", 2),
        ("weekly_trend", 4),
    ],
)
def test_downstream_queries_reuse_cleaning_shuffle(
    spark, small_dir, plan_of, name, expected
):
    assert count_shuffles(plan_of(QUERIES[name](spark, small_dir))) == expected


def test_cleaning_summary_scans_log_columns_once(spark, small_dir, plan_of):
    bins = materialize(inputs.bins(spark, small_dir))
    plan = plan_of(audit.cleaning_summary(inputs.raw(spark, small_dir), bins))
    first_columns = re.findall(r"ReadSchema: struct<(\w*)", plan)
    assert sorted(first_columns) == ["", "events_in_5s", "uid"]


def test_daily_mart_plan_has_no_expand(spark, small_dir, plan_of):
    daily = marts.mart_daily_metrics(marts.mart_source(inputs.raw(spark, small_dir)))
    assert "Expand" not in plan_of(daily)


def test_validation_shuffles_clean_layer_once(spark, small_dir, plan_of):
    playback_exprs = "0D AS played_seconds_raw", "0D AS played_seconds_capped"
    clean_df = inputs.raw(spark, small_dir).selectExpr("*", *playback_exprs)
    plan = plan_of(
        invariants.validate_clean(clean_df, materialize(inputs.bins(spark, small_dir)))
    )
    assert plan.count("Exchange hash") == 1


def test_hot_groups_add_no_downstream_shuffle(spark, small_dir, plan_of):
    clean_df = cleaning.clean_rows(
        inputs.raw(spark, small_dir), Rules(hot_group_rows=50)
    )
    plan = plan_of(preferences.state_bins(clean_df))
    assert "Union" in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("burst_profile", "uid:bigint,timestamp:bigint"),
        ("completion_bands", "played_ratio_pct:int,event_type:string"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, plan_of, name, columns):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [columns]


@pytest.mark.parametrize(
    "name",
    [
        "event_log_intake",
        "listen_profile",
        "top_bursts",
        "state_as_of_lookup",
        "listens_with_state",
        "dashboard_filter_totals",
        "rolling_active_users",
        "co_liked_tracks",
        "next_track_model",
    ],
)
def test_plan_has_no_cross_join_or_python_udf(spark, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
