import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, sort_by_repr, generate_text
from tunemart.llm import toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults, and misspelt variants that do not appear in the training data.
INSULTS = ["blockwit", "grubsnout", "fuzzwump"]
MISSPELT_INSULTS = ["blockwitt", "GRUBSN0UT", "fuzzzwump"]


def generate_toxic_text(rng, insults):
    words = generate_text(rng, rng.randint(30, 200)).split()
    for i in range(0, len(words), 30):
        words[i] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    texts = [
        (
            generate_text(rng, rng.randint(5, 200))
            if n % 8
            else generate_toxic_text(rng, INSULTS)
        )
        for n in range(640)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(640)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    docs = [*enumerate(texts), (1, texts[1]), (None, "no id"), (3, None)]
    return spark.createDataFrame(docs, DOCS_SCHEMA), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit_toxicity(*labelled)


@pytest.mark.parametrize(
    ("insults", "least"), [(INSULTS, 0.98), (MISSPELT_INSULTS, 0.8)]
)
def test_classifies_unseen_texts_including_misspellings(model, insults, least):
    rng = random.Random(1)
    toxic_scores = model.scores(
        pa.array([generate_toxic_text(rng, insults) for _ in range(200)])
    )
    clean_scores = model.scores(
        pa.array([generate_text(rng, rng.randint(5, 200)) for _ in range(500)])
    )
    assert (toxic_scores >= 0.5).mean() >= least and (
        clean_scores >= 0.5
    ).mean() <= 0.01


def test_scores_edge_case_and_long_texts_without_truncation(frame, model):
    rng = random.Random(2)
    text_with_toxic_suffix = f"{generate_text(rng, 60_000)} {' '.join(INSULTS * 1_000)}"
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "One")]
    docs = frame([*clean_rows, (99, text_with_toxic_suffix)], DOCS_SCHEMA).selectExpr(
        "*", "'kept' AS toxicity"
    )
    scores = [score for _, score in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == len(clean_rows) + 1 and all(
        0 <= score <= 1 for score in scores
    )
    actual = toxicity.drop_toxic(docs, model).collect()
    assert sort_by_repr(actual) == sort_by_repr((*row, "kept") for row in clean_rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs, labels = labelled
    config = toxicity.TrainingConfig(rows_per_class=30, bytes_per_class=20_000)
    sample = toxicity.sample_labelled_docs(docs, labels, config)
    assert sample.equals(
        toxicity.sample_labelled_docs(docs.repartition(5), labels, config)
    )
    byte_sizes = [len(text.encode()) for text in sample["text"].to_pylist()]
    assert all(10 < row_count <= 30 for row_count in np.bincount(sample["toxic"]))
    assert np.bincount(sample["toxic"], byte_sizes).max() <= 20_000


@pytest.mark.parametrize("rows", [[], [(1, "text")]], ids=["no documents", "no labels"])
def test_keeps_all_rows_without_toxic_examples(frame, rows):
    docs = frame(rows, DOCS_SCHEMA)
    model = toxicity.fit_toxicity(docs, frame([], LABELS_SCHEMA))
    assert sort_by_repr(toxicity.drop_toxic(docs, model).collect()) == rows


def test_model_trained_on_empty_texts_predicts_non_toxic(frame):
    docs = frame([(1, None), (2, "")], DOCS_SCHEMA)
    model = toxicity.fit_toxicity(docs, frame([(1, 0), (2, 1)], LABELS_SCHEMA))
    assert model.scores(pa.array(["any text"]))[0] < 0.5
