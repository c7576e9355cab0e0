import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import sort_by_repr
from tunemart.llm.rows import row_hash, take_rows
from tunemart.llm.sampling import draw
from tunemart.llm.tasks import map_texts
from tunemart.llm.words import NON_ALPHANUMERIC, count_words, split_words

TEXTS = st.lists(st.none() | st.text("aZ9 \n,é🙂\0"), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_spans_match_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = split_words(column, NON_ALPHANUMERIC, lower=True)
    matches = [
        list(re.finditer("[a-zA-Z0-9\x80-\U0010ffff]+", text or "")) for text in texts
    ]
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    assert decoded_words == [
        match[0].lower() for doc_matches in matches for match in doc_matches
    ]
    indices = list(range(len(decoded_words)))
    assert words.spans(indices, indices) == [
        [match.span() for match in doc_matches] for doc_matches in matches
    ]
    assert count_words(column).tolist() == [
        len((text or "").encode().split()) for text in texts
    ]


def test_computed_column_replaces_passthrough_column_with_same_name(frame):
    docs = frame(
        [(1, "a b", "old", 7)], "doc_id long, text string, SIZE string, `a.b` int"
    )
    result_df = map_texts(
        docs, lambda texts: {"size": count_words(texts)}, "size long", docs.columns
    )
    assert result_df.first().asDict() == {
        "doc_id": 1,
        "text": "a b",
        "a.b": 7,
        "size": 2,
    }


def test_take_rows_matches_on_all_columns(frame):
    input_rows = [
        (None, "a", None),
        (None, None, "a"),
        (1, "b", "x"),
        (1, "b", "x"),
        (1, "c", "x"),
    ]
    docs = frame(input_rows, "doc_id long, text string, identity string")
    selection_df = docs.distinct().withColumn("row_hash", row_hash(docs))
    selection_df = selection_df.selectExpr(
        "*", "CASE text WHEN 'a' THEN 1 WHEN 'b' THEN 3 ELSE 0 END copies"
    )
    assert sort_by_repr(take_rows(docs, selection_df).collect()) == [
        (1, "b", "x")
    ] * 3 + [(None, "a", None)]


def test_sample_selects_rows_with_lowest_hashes(spark):
    all_rows = draw(spark.range(3_000), 5_000, "id").collect()
    assert len(all_rows) == 3_000
    assert draw(spark.range(3_000).repartition(5), 40, "id").collect() == all_rows[:40]
