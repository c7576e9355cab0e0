"""Test the distributed primitives against simple single-node reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lag, lead, shiftright

from tests.compare import assert_tables_equal, rows
from tests.samples import DAY
from tunemart.concurrency import run_concurrently
from tunemart.frames import diff_by_key
from tunemart.scaling import graphs, ranking
from tunemart.scaling.skew import skew_safe_join, split_hot_groups
from tunemart.scaling.timelines import as_of_join, with_adjacent_value


def test_split_hot_groups_detects_skewed_key(spark):
    keys = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    normal_df, hot_df = split_hot_groups(keys, ["key"], limit=2_000)
    assert (normal_df.count(), rows(hot_df.groupBy("key").count())) == (
        20_000,
        [(None, 10_000)],
    )
    assert split_hot_groups(normal_df, ["key"], limit=2_000)[1] is None


def test_skew_safe_join_splits_hot_key_without_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    events = session.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id, 0) key"
    )
    joined = skew_safe_join(events, events.groupBy("key").count(), "key")
    assert len(joined.collect()) == 40_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_ranks_are_consecutive_across_partitions(spark, many_partitions):
    scores = spark.range(5_000).selectExpr(
        "id", "if(id % 3 = 0, 0, hash(id) % 50) AS score"
    )
    ranked = rows(
        ranking.with_rank(scores, desc("score"), "id"), "rank", "id", "ranked_rows"
    )
    sorted_rows = sorted(rows(scores), key=lambda row: (-row[1], row[0]))
    assert ranked == [
        (rank, row[0], 5_000) for rank, row in enumerate(sorted_rows, start=1)
    ]


def test_quantiles_are_exact_across_blocks(frame, many_partitions):
    values = np.random.default_rng(0).integers(-5_000, 5_000, 3_000) ** 3 // 10**8
    histogram = frame(Counter(values.tolist()).items(), "value long, count long")
    cumulative = ranking.with_cumulative_counts(
        histogram, "value", block=shiftright("value", 6)
    )
    quantiles = (0.0, 0.25, 0.5, 0.99, 1.0)
    actual = cumulative.agg(
        *(ranking.linear_quantile("value", q) for q in quantiles)
    ).first()
    assert list(actual) == pytest.approx(np.quantile(values, quantiles))


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_value_matches_lag_and_lead(frame, many_partitions, following):
    rng = random.Random(0)
    records = [
        (key, time, rng.randrange(100))
        for key, size in ((None, 30), (1, 200), (2, 3), (3, 0))
        for time in (None, *rng.sample(range(-1, 20 * DAY), size))
    ]
    df = frame(records, "key long, time long, value long")
    key_window = Window.partitionBy("key").orderBy("time")
    expected_col = (lead if following else lag)("value").over(key_window)
    actual = with_adjacent_value(df, ["key"], "time", "value", "other", following)
    assert_tables_equal(actual, df.withColumn("other", expected_col))


def test_as_of_join_returns_latest_prior_value(frame, many_partitions):
    rng = random.Random(0)
    times = range(0, 12 * DAY, DAY // 4)
    changes = sorted(
        (key, t, rng.randrange(100)) for key in range(4) for t in rng.sample(times, 9)
    )
    probes = [(rng.randrange(5), rng.choice(times)) for _ in range(300)]

    def get_prior_value(key, time):
        return next((v for k, t, v in reversed(changes) if k == key and t < time), None)

    left = frame(probes, "key long, t long")
    right = frame(changes, "key long, t long, v long")
    actual = rows(as_of_join(left, right, ["key"], "t", ["v"]))
    assert actual == [(*probe, get_prior_value(*probe)) for probe in sorted(probes)]


def test_connected_components_handles_long_chains_and_stars(frame):
    nodes = random.Random(0).sample(range(-1_000, 1_000), 260)
    chain = nodes[:200]
    star = nodes[200:259]
    isolated = nodes[259]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (isolated, isolated),
    ]
    actual = dict(rows(graphs.connected_components(frame(edges * 2, "a long, b long"))))
    assert actual == {
        n: min(component)
        for component in (chain, star)
        for n in component
        if n != min(component)
    }


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_page_rank_matches_power_iteration(frame, monkeypatch, broadcast_limit):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", broadcast_limit)
    weights = np.random.default_rng(0).integers(0, 3, (12, 12))
    weights[:2], weights[:, 5] = 0, 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(12, 1 / 12) for row in weights]
    )
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * scores @ transition_matrix

    ranks = graphs.page_rank(
        frame(edges, "source long, target long, weight long"), iterations=7
    )
    expected = np.column_stack([range(12), weights.sum(0), weights.sum(1), scores])
    np.testing.assert_allclose(rows(ranks), expected, rtol=1e-12)


def test_page_rank_shuffles_only_non_hub_edges_above_broadcast_limit(
    frame, monkeypatch
):
    hub_edges = [(hub, node, 1 + node % 3) for hub in (0, 1) for node in range(2, 30)]
    non_hub_edges = [(2, 0, 1), (3, 4, 2), (3, 40, 1), (50, 1, 5)]
    edges = frame(hub_edges + non_hub_edges, "source long, target long, weight long")
    expected = rows(graphs.page_rank(edges, iterations=3))
    original_links, shuffled_edges = graphs._links, []

    def spy_links(*args):
        broadcast_links, shuffle_links = original_links(*args)
        shuffled_edges.extend(rows(shuffle_links, "source", "node"))
        return broadcast_links, shuffle_links

    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 2)
    monkeypatch.setattr(graphs, "_links", spy_links)
    np.testing.assert_allclose(
        rows(graphs.page_rank(edges, iterations=3)), expected, rtol=1e-12
    )
    assert shuffled_edges == [edge[:2] for edge in non_hub_edges]


def test_diff_by_key_is_null_safe(frame):
    schema = "key long, value long"
    before = frame([(None, 1), (1, None), (2, 2), (3, 3)], schema)
    after = frame([(None, 5), (1, None), (2, None), (4, 4)], schema)
    assert rows(diff_by_key(before, after, ["key"])) == [
        (None, 5, "update", (None, 1)),
        (2, None, "update", (2, 2)),
        (3, 3, "delete", (3, 3)),
        (4, 4, "insert", None),
    ]


def test_failing_concurrent_step_does_not_cancel_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
