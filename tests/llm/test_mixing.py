import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import sort_by_repr
from tunemart.llm import mixing

DOCS_SCHEMA = "doc_id long, text string, source string"
MIX_PARAMS = {"scale": 1.5, "max_epochs": 2, "block_docs": 40}


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.choice([0, 5, 5, 40, 41, 900], 60))[::-1]
    probs = rng.random(60)
    samples = np.array(
        [mixing.run_flight_phase(probs, sizes, rng) for _ in range(1_500)]
    )
    assert ((samples % 1 > 0).sum(axis=1) <= mixing.LANDING_UNITS).all()
    np.testing.assert_allclose(samples @ sizes, probs @ sizes)
    np.testing.assert_allclose(samples.sum(axis=1), probs.sum())
    np.testing.assert_allclose(samples.mean(axis=0), probs, atol=0.05)


def test_flight_phase_resolves_oversized_document():
    rng = np.random.default_rng(0)
    sizes = np.append(9_000, np.sort(rng.integers(900, size=200))[::-1])
    probs = np.full(201, 0.5)
    assert {mixing.run_flight_phase(probs, sizes, rng)[0] for _ in range(50)} == {0, 1}


def test_landing_phase_selects_balanced_rounding():
    rounded = mixing.run_landing_phase(
        np.full(4, 0.5), np.array([9, 6, 4, 1]), np.random.default_rng(0)
    )
    assert rounded.tolist() in ([1, 0, 0, 1], [0, 1, 1, 0])


def test_redistributes_excess_until_no_source_exceeds_its_cap(frame):
    # Of 2,100 words, "B" is capped at 200, pushing "a" over its cap of 400. The rest is split 1:5.
    sizes = {"B": 100, "a": 200, "é": 400, None: 700}
    docs = frame(
        [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())],
        DOCS_SCHEMA,
    )
    plan = mixing.plan_mix(
        docs, mixing.MixConfig(mixing.round_robin_weights([5, 2, 1]), **MIX_PARAMS)
    ).collect()
    assert {row.source: row.target for row in plan} == {
        "B": 200,
        "a": 400,
        "é": 250,
        None: 1_250,
    }


def test_sources_meet_targets_regardless_of_partitioning(frame):
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["b"] * 60 + ["c"] * 150 + [None] * 40
    rows = [
        (n, "w\t" * rng.randint(0, 300), source) for n, source in enumerate(sources)
    ]
    rows += [(7, "x y z", "hot")] * 50 + [
        (None, None, "silent"),
        (None, "w " * 3_000, "hot"),
    ]
    docs = frame(rows, DOCS_SCHEMA).selectExpr("*", "'clash' AS size", "0 AS copies")
    config = mixing.MixConfig(mixing.round_robin_weights([5, 1, 3]), **MIX_PARAMS)
    plan = mixing.plan_mix(docs, config).collect()

    assert sort_by_repr((r.doc_id, r.source, r.size) for r in plan) == sort_by_repr(
        (doc_id, source, len((text or "").split())) for doc_id, text, source in rows
    )
    assert {row.copies for row in plan} <= {0, 1, 2}
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        tolerance = 3_000 if source == "hot" else 10
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=tolerance
        )
        rate = target / max(source_rows[0].source_size, 1)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=7
        )

    mixed = mixing.mix_sources(docs.repartition(5), config)
    assert mixed.columns == docs.columns
    assert Counter(
        (r.doc_id, len((r.text or "").split())) for r in mixed.collect()
    ) == Counter((row.doc_id, row.size) for row in plan for _ in range(row.copies))


def test_empty_input_returns_empty_plan(frame):
    assert (
        mixing.plan_mix(
            frame([], DOCS_SCHEMA), mixing.MixConfig(mixing.round_robin_weights([1]))
        ).collect()
        == []
    )
