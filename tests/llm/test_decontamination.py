import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, sort_by_repr, generate_text
from tunemart.llm.arrays import concat_ranges
from tunemart.llm.decontamination import decontaminate, find_contamination
from tunemart.llm.fm_index import SEPARATOR, FMIndex

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOLS = st.sampled_from([1, 2, 70_000])
TEXTS = st.lists(st.lists(SYMBOLS, max_size=80), max_size=4)


@settings(deadline=None, database=None)
@given(TEXTS, st.lists(SYMBOLS, min_size=1, max_size=5))
def test_fm_index_locates_all_occurrences(texts, phrase):
    symbols = [
        symbol for text in [*texts, *texts, [70_000]] for symbol in [*text, SEPARATOR]
    ]
    index = FMIndex(np.array(symbols), sample_rate=7)
    rows = concat_ranges(
        *index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(rows)) == expected


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(text, items):
    words = reference_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_words(item_text)
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [600, 1 << 20])
def test_overlap_matches_brute_force_for_any_shard_size(frame, shard_bytes):
    rng = random.Random(0)
    items = [(n, generate_text(rng, rng.randint(8, 30))) for n in range(5, 15)]
    items += [
        (100, items[0][1]),
        (6, "ONE, two"),
        (None, "straße"),
        (1, None),
        (2, "same " * 12),
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 20_000) + "\n" + items[3][1].upper()]
    for _ in range(60):
        words = rng.choice(items[:10])[1].split()
        start = rng.randrange(4)
        texts.append(
            f"{generate_text(rng, 5)} {', '.join(words[start:][:12])}. {generate_text(rng, start)}"
        )
    # A passage must not match across a document boundary.
    texts += [" ".join(items[0][1].split()[:6]), " ".join(items[0][1].split()[6:12])]
    rows = [*enumerate(texts), (None, texts[10]), (10, texts[10])]
    docs = frame(rows, DOCS_SCHEMA).selectExpr("*", "'clash' AS n_hit")

    result = find_contamination(
        docs, frame(items, BENCHMARK_SCHEMA), shard_bytes=shard_bytes
    )
    expected = [(doc_id, *reference_overlap(text, items)) for doc_id, text in rows]
    assert sort_by_repr(row[:4] for row in result.collect()) == sort_by_repr(expected)


def test_removes_passages_and_preserves_clean_rows(frame):
    benchmark = frame([(1, "b c d"), (2, "c d e f")], BENCHMARK_SCHEMA)
    rows = [
        (1, "é🙂 B, c d e f! x b c d.", 0),
        (2, "b c d!", 6),
        (3, "b c x", 99),
        (4, None, None),
    ]
    docs = frame(rows, f"{DOCS_SCHEMA}, spans int")
    assert find_contamination(docs, benchmark, window=3).first()["spans"] == [
        (3, 13),
        (17, 22),
    ]
    cleaned = decontaminate(docs, benchmark, window=3, length_column="spans")
    assert sort_by_repr(cleaned.collect()) == [(1, "é🙂 ! x .", 8), *rows[2:]]


def test_handles_empty_tables(frame):
    assert (
        find_contamination(
            frame([], DOCS_SCHEMA), frame([(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result = find_contamination(
        frame([(1, "a")], DOCS_SCHEMA), frame([], BENCHMARK_SCHEMA)
    )
    assert sort_by_repr(result.collect()) == [(1, 1, 0, [], [], None)]


def test_drops_document_when_removal_creates_new_match(frame):
    benchmark = frame([(1, "one two three four"), (2, "red fox")], BENCHMARK_SCHEMA)
    texts = [
        "So one two red fox three four.",
        "A red fox ran.",
        "Red fox!",
        "one two",
        None,
    ]
    docs = frame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    cleaned = decontaminate(docs, benchmark)
    assert sorted(map(tuple, cleaned.collect())) == [
        (1, "A  ran."),
        (3, "one two"),
        (4, None),
    ]
    assert decontaminate(docs.filter("doc_id = 2"), benchmark).collect() == []
