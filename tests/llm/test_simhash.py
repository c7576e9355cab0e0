import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, sort_by_repr, generate_text
from tunemart.llm import pivots, simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_edges(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints(seed):
    """Generate fingerprints from random walks of single bit flips, plus a dense cluster near zero."""
    rng = random.Random(seed)
    values = set(range(0, 512, 3))
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= 1 << rng.randrange(64)
            if rng.random() < 0.5:
                values.add(value)
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_pivot_filter_finds_all_pairs_within_radius(radius):
    values = clustered_fingerprints(radius)
    values = np.append(values, values[:5])
    tiles = np.arange(len(values)) % 2 - 1
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    expected = np.argwhere(
        np.triu((distances <= radius) & (tiles[:, None] == tiles), 1)
    )
    actual = np.sort(pivots.find_close_pairs(tiles, values, radius).T)
    assert sorted(actual.tolist()) == expected.tolist()


@pytest.mark.parametrize(
    ("radius", "slice_rows", "chance_rows"), [(2, 16, 256), (3, 2048, 1e-4)]
)
def test_connected_components_are_independent_of_cell_size(
    frame, monkeypatch, radius, slice_rows, chance_rows
):
    monkeypatch.setattr(pivots, "_CHANCE_ROWS_PER_CELL", chance_rows)
    values = clustered_fingerprints(7).tolist()
    fingerprints = frame([(value,) for value in values], "fingerprint long")
    edges = pivots.build_hamming_edges(fingerprints, radius, slice_rows).collect()
    assert reference_components(values, edges) == reference_components(
        values, reference_edges(values, radius)
    )
    assert len(edges) <= 6 * len(values)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(12):
        words = generate_text(rng, 400).split()
        for _ in range(6):
            words[rng.randrange(400)] = "Changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, "no id"),
        (3, texts[3]),
        (3, "other text"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(fingerprints, reference_edges(set(fingerprints), 2))

    def get_min_doc_id(value):
        ids = [
            row[0] for row, other in zip(rows, fingerprints) if other in groups[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    assert len(set(map(frozenset, groups.values()))) < len(groups)
    return rows, [
        (row[0], value, get_min_doc_id(value)) for row, value in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force(frame, corpus):
    rows, expected = corpus
    docs = (
        frame(rows, DOCS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "'clash' AS fingerprint", "1 AS root")
    )
    actual = simhash.near_duplicate_groups(docs).collect()
    assert sort_by_repr(
        (i, value % 2**64, group) for i, value, group in actual
    ) == sort_by_repr(expected)


def test_deduplication_keeps_one_unchanged_row_per_group(frame, corpus):
    rows, expected = corpus
    docs = frame(rows, DOCS_SCHEMA).selectExpr("*", "'kept' AS row_hash", "7 AS copies")
    canonical_rows = {
        (*row, "kept", 7) for row, (i, _, group) in zip(rows, expected) if i == group
    }
    assert sort_by_repr(simhash.drop_near_duplicates(docs).collect()) == sort_by_repr(
        canonical_rows
    )


def test_fingerprint_of_text_spanning_multiple_shingle_batches():
    text = "a b c d " * 20_000 + "e f g " * 30_000
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_empty_input_returns_no_groups(frame):
    assert simhash.near_duplicate_groups(frame([], DOCS_SCHEMA)).collect() == []
