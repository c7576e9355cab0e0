"""Test that the user and content marts keep shuffle bytes per event low and accept any ID type."""

import pytest

from tests.compare import rows
from tests.samples import listen
from tests.traffic import sum_shuffle_metric, generate_listens
from tunemart.operators import marts


@pytest.mark.parametrize(
    ("build", "limit"), [(marts.mart_user_segments, 9.85), (marts.content_figures, 11)]
)
def test_marts_stay_within_shuffle_budget(frame, build, limit):
    events = generate_listens()
    assert sum_shuffle_metric(
        build(marts.mart_source(frame(events).coalesce(1)))
    ) < limit * len(events)


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_track_ids_differing_only_in_high_bits_do_not_collide(frame, id_type):
    events_df = frame([listen(item=item) for item in (7, 7, 7 + 2**32, 7 - 2**63)])
    source_df = marts.mart_source(
        events_df.withColumn("item_id", events_df.item_id.cast(id_type))
    )
    assert rows(
        marts.mart_user_segments(source_df), "total_events", "unique_items"
    ) == [(4, 3)]
