import random
from collections import Counter, defaultdict

import pytest

from tests.compare import rows, run_sql
from tests.samples import DAY, make_action, make_listen_burst, listen
from tunemart.operators import bots, cleaning, popularity, sequences, similarity
from tunemart.queries import behaviour
from tunemart.queries.inputs_sql import WITH_LAYERS


def test_session_continues_across_midnight_and_exact_gap(frame):
    timestamps = (DAY - 1_800, DAY, DAY + 1_800, DAY + 3_605)
    clean_df = cleaning.clean_rows(
        frame([listen(at=ts, item=n % 2) for n, ts in enumerate(timestamps)])
    )
    sessions_df = sequences.listening_sessions(clean_df)
    assert rows(sessions_df, "session_start", "listens", "unique_items") == [
        (timestamps[0], 3, 2),
        (timestamps[3], 1, 1),
    ]


def test_track_transitions_ignore_offline_sync_bins(frame):
    events_df = frame(
        [
            listen(at=DAY - 5, item=1),
            *make_listen_burst(21, at=DAY),
            listen(at=DAY + 5, item=2),
        ]
    )
    transitions_df = sequences.build_track_transitions(cleaning.clean_rows(events_df))
    assert rows(transitions_df, "item_id", "next_item_id") == [(1, 2)]


def test_uptake_counts_likes_from_discovery_through_end_of_horizon(frame):
    delays = (-5, 0, 30 * DAY, 30 * DAY + 5)
    events = [listen(at=10, item=n) for n in range(4)]
    events += [
        make_action("like", at=10 + delay, item=n) for n, delay in enumerate(delays)
    ]
    uptake_df = popularity.recommendation_uptake(frame(events))
    assert rows(uptake_df, "discoveries", "liked", "returned") == [(4, 2, 0)]


def test_bot_rings_link_users_transitively_through_shared_tracks(frame):
    first_item_by_uid = {9: 0, 4: 100, 7: 200, 2: 5_000}
    events = [
        event
        for uid, first_item in first_item_by_uid.items()
        for event in make_listen_burst(101, uid, 0, first_item)
    ]
    rings_df = bots.bot_rings(
        cleaning.get_binned_events(frame([*events, listen(uid=2, at=5, item=0)]))
    )
    assert rows(rings_df) == [
        (2, 2, 1, 101, 101),
        *((uid, 4, 3, 301, 303) for uid in (4, 7, 9)),
    ]


def test_flow_rank_matches_reference_pagerank(spark, odd_dir):
    edges = run_sql(
        f"{WITH_LAYERS} FROM steps WHERE item_id <> next_item_id", odd_dir
    ).to_pydict()
    out_degree = Counter(edges["item_id"])
    in_degree = Counter(edges["next_item_id"])
    tracks = sorted(out_degree | in_degree)
    scores = dict.fromkeys(tracks, 1 / len(tracks))
    for _ in range(20):
        dangling_mass = sum(scores[track] for track in tracks if not out_degree[track])
        contributions = dict.fromkeys(tracks, dangling_mass / len(tracks))
        for source, target in zip(edges["item_id"], edges["next_item_id"]):
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            track: 0.15 / len(tracks) + 0.85 * contributions[track] for track in tracks
        }

    expected = [
        (t, in_degree[t], out_degree[t], pytest.approx(scores[t], rel=1e-9))
        for t in tracks
    ]
    assert rows(behaviour.track_flow_rank(spark, odd_dir)) == expected


def nearest_by_brute_force(likes, k):
    users_by_item = defaultdict(set)
    for uid, item in likes:
        users_by_item[item].add(uid)
    results = []
    for item, users in sorted(users_by_item.items()):
        neighbours = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_item,
                len(users & other_users),
            )
            for other_item, other_users in users_by_item.items()
            if other_item != item and len(users & other_users) >= 2
        )
        results += [
            (item, n + 1, neighbour, overlap, -neg_jaccard)
            for n, (neg_jaccard, neighbour, overlap) in enumerate(neighbours[:k])
        ]
    return results


@pytest.mark.parametrize(
    ("heavy_users", "block_tracks"), [(0, 1_024), (1, 3), (4, 16), (80, 40)]
)
def test_co_liked_tracks_match_brute_force_under_user_skew(
    frame, heavy_users, block_tracks
):
    rng = random.Random(0)
    likes_per_user = [
        *([150, 120, 90, 40] * 20)[:heavy_users],
        *(rng.randint(1, 12) for _ in range(100)),
    ]
    likes = [
        (uid, item)
        for uid, num_likes in enumerate(likes_per_user)
        for item in rng.sample(range(160), num_likes)
    ]
    events_df = frame(
        [make_action("like", uid, 0, item) for uid, item in likes + likes[::7]]
        + [listen()]
    )
    result_df = similarity.co_liked_tracks(events_df, k=4, block_tracks=block_tracks)
    assert rows(result_df) == nearest_by_brute_force(likes, k=4)


@pytest.mark.parametrize("heavy_users", [0, 1, 3])
def test_co_liked_tracks_match_brute_force_with_small_tiles_and_batches(
    frame, monkeypatch, heavy_users
):
    monkeypatch.setattr(similarity, "TILE_OFFERS", 100)
    rng = random.Random(1)
    likes_per_user = [55] * heavy_users + [rng.randint(1, 8) for _ in range(80)]
    likes = [
        (uid, item)
        for uid, num_likes in enumerate(likes_per_user)
        for item in rng.sample(range(60), num_likes)
    ]
    events_df = frame([make_action("like", uid, 0, item) for uid, item in likes])
    expected = nearest_by_brute_force(likes, k=3)
    assert rows(similarity.co_liked_tracks(events_df, k=3, block_tracks=25)) == expected

    monkeypatch.setattr(similarity, "PAIRS_AT_ONCE", 7)
    liker_counts = Counter(item for _, item in likes)
    tile_rows = [
        (is_query, uid, item, liker_counts[item])
        for uid, item in likes
        for is_query in (False, True)
    ]
    tile_table = frame(
        tile_rows, "asks boolean, uid long, item_id long, likers long"
    ).toArrow()
    actual = [
        tuple(row.values())
        for row in similarity._top_k_neighbours(tile_table, 3).to_pylist()
    ]
    assert actual == [(item, *values) for item, _, *values in expected]


def test_each_like_is_shuffled_once_per_block_and_once_as_query_row(frame):
    likes = [(uid, item, 3) for uid in range(3) for item in range(200)]
    tiles_df = similarity._partition_into_tiles(
        frame(likes, "uid long, item_id long, likers long"), 4
    )
    assert rows(tiles_df.groupBy("asks").count()) == [(False, 4 * 600), (True, 600)]
