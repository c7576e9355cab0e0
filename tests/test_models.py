"""Test the models for holdout accuracy and recovery of known patterns in synthetic data."""

import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from tests.compare import rows, run_sql
from tests.samples import DAY, make_action, make_listen_burst, listen
from tunemart.models import accounts, clusters, next_track, recommendations, skips
from tunemart.operators import cleaning
from tunemart.queries import models
from tunemart.queries.inputs_sql import WITH_LAYERS

HOLDOUT_START = models.FIRST_HELD_OUT_DAY * DAY


def layer(statement, data_dir):
    return run_sql(f"{WITH_LAYERS} {statement}", data_dir).to_pandas()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def assert_ranked_lists(rankings, group_col, item_col):
    assert np.isfinite(rankings["score"]).all()
    for _, group in rankings.sort_values("rank").groupby(group_col):
        assert list(group["rank"]) == list(range(1, len(group) + 1))
        assert group[item_col].is_unique and group["score"].is_monotonic_decreasing


def test_skip_model_beats_per_user_skip_rate_baseline(spark, medium_dir):
    listens = layer("FROM clean WHERE is_listen", medium_dir)
    train = listens[listens["timestamp"] < HOLDOUT_START]
    skipped = train["played_ratio_pct"] < 10
    scored = models.short_listen_model(spark, medium_dir).toArrow().to_pandas()
    user_skip_rate = (
        scored["uid"].map(skipped.groupby(train["uid"]).mean()).fillna(skipped.mean())
    )

    labels = scored["is_short"]
    predicted = scored["probability"]
    assert len(scored) == len(listens) - len(train)
    assert compute_roc_auc(labels, predicted) > compute_roc_auc(labels, user_skip_rate)
    assert predicted.mean() == pytest.approx(labels.mean(), abs=0.02)


@pytest.mark.parametrize(
    "ratio", [0, 100, None], ids=["all short", "none short", "no history"]
)
def test_skip_model_handles_single_class_or_empty_training_data(frame, ratio):
    history = (
        [] if ratio is None else [listen(at=5 * n, ratio=ratio) for n in range(50)]
    )
    predicted = skips.fit_skip_model(frame(history)).predict(
        frame([listen(), listen(9, 0, 9)])
    )
    assert all(0 < p < 1 for (p,) in rows(predicted, "probability"))


def test_next_track_model_beats_popularity_baseline(spark, medium_dir):
    steps = layer("FROM steps", medium_dir)
    is_holdout = steps["next_timestamp"] >= HOLDOUT_START
    train = steps[~is_holdout]
    holdout = steps[is_holdout]
    predicted = models.next_track_model(spark, medium_dir).toArrow().to_pandas()

    assert_ranked_lists(predicted, "item_id", "next_item_id")
    assert len(predicted) == 5 * train["item_id"].nunique()
    top_tracks = train["next_item_id"].value_counts().index[:5]
    assert (
        len(holdout.merge(predicted))
        >= 2 * holdout["next_item_id"].isin(top_tracks).sum()
    )


def test_rare_tracks_fall_back_on_popular_successors(frame):
    steps = frame(
        [(1, 2)] * 30 + [(1, 3)] * 2 + [(4, 5)] * 3, "item_id long, next_item_id long"
    )
    predicted = next_track.predict_next_tracks(steps, prior_steps=1.0).filter(
        "item_id = 4"
    )
    assert rows(predicted, "rank", "next_item_id") == [(1, 5), (2, 2), (3, 3)]
    assert sum(score for (score,) in rows(predicted, "score")) == pytest.approx(1)


def test_recommendations_match_popularity_baseline_with_higher_coverage(
    spark, medium_dir
):
    predicate = "played_ratio_pct >= 90 AND NOT is_suspected_bot_user"
    listens = layer(f"FROM clean WHERE {predicate}", medium_dir)
    train, holdout = (
        set(zip(split["uid"], split["item_id"]))
        for _, split in listens.groupby(listens["timestamp"] >= HOLDOUT_START)
    )
    listener_counts = Counter(item for _, item in train)
    top_tracks = sorted(
        listener_counts, key=lambda item: (-listener_counts[item], item)
    )
    baseline = {
        pair
        for uid in {uid for uid, _ in train}
        for pair in islice(
            ((uid, item) for item in top_tracks if (uid, item) not in train), 10
        )
    }
    rankings = models.track_recommendations(spark, medium_dir).toArrow().to_pandas()
    recommended = set(zip(rankings["uid"], rankings["item_id"]))

    assert_ranked_lists(rankings, "uid", "item_id")
    assert len(recommended) == len(baseline) and not recommended & train
    assert len(recommended & holdout) >= len(baseline & holdout)
    assert rankings["item_id"].nunique() >= 2 * len({item for _, item in baseline})


def test_recommendations_are_limited_to_unheard_tracks(frame):
    heard = {2**40: (1, 2, 2**50), -3: (1,), 7: (1, 2)}
    listens = frame(
        [listen(uid, 0, item) for uid, items in heard.items() for item in items * 2]
    )
    actual = rows(recommendations.recommend_tracks(listens), "uid", "item_id")
    assert actual == [(-3, 2), (-3, 2**50), (7, 2**50)]


def test_blocked_top_k_search_matches_brute_force(frame):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(30, 4)).astype("float32")
    tracks = (rng.normal(size=(80, 4)) / np.sqrt(np.arange(1, 81))[:, None]).astype(
        "float32"
    )
    is_heard = rng.random((30, 80)) < np.linspace(0, 0.9, 30)[:, None]
    actual = recommendations.top_k_unheard_tracks(
        frame(enumerate(users.tolist()), "user int, features array<float>"),
        frame(enumerate(tracks.tolist(), start=1), "track int, features array<float>"),
        frame((np.argwhere(is_heard) + [0, 1]).tolist(), "user int, track int"),
        k=3,
        block_tracks=4,
        tile_users=8,
    )
    top_k = np.argsort(-np.where(is_heard, -np.inf, users @ tracks.T))[:, :3] + 1
    expected = [
        (user, rank + 1, track) for (user, rank), track in np.ndenumerate(top_k)
    ]
    assert rows(actual, "user", "rank", "track") == expected


def test_users_are_assigned_to_nearest_centroid(spark, medium_dir):
    users = models.user_behaviour_clusters(spark, medium_dir).toArrow().to_pandas()
    features = users[list(clusters.FEATURE_COLUMNS)]
    centroids = features.groupby(users["cluster"]).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (distances.argmin(axis=1) == users["cluster"]).mean() > 0.97


@pytest.mark.parametrize("kinds", [1, 4])
def test_clustering_recovers_synthetic_user_groups(frame, kinds):
    profiles = [(100, 1), (100, 0), (0, 1), (50, 0)]
    log = [
        listen(
            uid, 5 * n, n, profiles[uid % kinds][0], organic=profiles[uid % kinds][1]
        )
        for uid in range(40)
        for n in range(1 + uid % 3)
    ]
    assignments = rows(clusters.behaviour_clusters(frame(log)), "uid", "cluster")
    assert len({(uid % kinds, cluster) for uid, cluster in assignments}) == kinds
    assert len({cluster for _, cluster in assignments}) == kinds


def test_clustering_separates_closely_spaced_groups(frame):
    centers = [
        (0.5, 0.5, 0.1),
        (0.519, 0.5, 0.1),
        (0.5, 0.519, 0.1),
        (0.519, 0.519, 0.1),
    ]
    points = np.tile(centers, (30, 1)) + np.random.default_rng(0).uniform(
        0, 9e-4, (120, 3)
    )
    schema = ", ".join(
        ["uid long", *(f"{name} double" for name in clusters.FEATURE_COLUMNS)]
    )
    features = frame(
        [(uid, *point) for uid, point in enumerate(points.tolist())], schema
    )
    actual = rows(
        clusters.assign_clusters(features, clusters.fit_centroids(features)),
        "uid",
        "cluster",
    )

    def compute_inertia(labels):
        return sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )

    assert compute_inertia(np.array(actual)[:, 1]) <= 1.4 * compute_inertia(
        np.arange(120) % 4
    )


def test_anomaly_scores_flag_automated_and_shared_accounts(frame):
    rng = random.Random(0)

    def generate_session(uid, timestamp):
        for _ in range(12):
            ratio = rng.choice([2, rng.randint(10, 89), 100])
            length = rng.randint(120, 300)
            yield listen(uid, timestamp, rng.randrange(500), ratio, length)
            timestamp += 5 * (length * ratio // 500 + rng.randint(1, 3))

    def generate_sessions(uid, per_day):
        starts = (
            day * DAY + 5 * rng.randrange(16_000) for day in list(range(8)) * per_day
        )
        return [event for start in starts for event in generate_session(uid, start)]

    bot_uid = 100
    shared_uid = 101
    like_farm_uid = 102
    burst_uid = 103
    log = [event for uid in range(60) for event in generate_sessions(uid, per_day=1)]
    log += [
        listen(bot_uid, 35 * n, 7, ratio=17) for n in range(300)
    ] + generate_sessions(shared_uid, per_day=30)
    log += [make_action("like", like_farm_uid, 60 * n, n) for n in range(200)]
    log += [
        event
        for day in range(8)
        for event in make_listen_burst(25, burst_uid, day * DAY)
    ] + make_listen_burst(40, 0)
    scored = accounts.account_anomaly_scores(cleaning.clean_rows(frame(log)))
    flagged = scored.filter("is_suspicious").selectExpr(
        "uid", "automation_score > sharing_score"
    )
    assert rows(flagged) == [
        (bot_uid, True),
        (shared_uid, False),
        (like_farm_uid, True),
        (burst_uid, True),
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.short_listen_model,
        models.next_track_model,
        models.track_recommendations,
        models.user_behaviour_clusters,
        models.account_anomaly_scores,
    ],
)
def test_models_return_no_nulls_on_edge_case_logs(spark, odd_dir, query):
    result = query(spark, odd_dir).drop("main_signal").toArrow().to_pandas()
    assert len(result) > 0 and result.notna().all(axis=None)
