"""Tests for the predefined queries on sample tables and the pipeline on a synthetic corpus."""

import hashlib
import random
import re
from collections import Counter
from html import unescape

import pytest

import corpus_pipeline
from tests.llm.texts import sort_by_repr, generate_text
from tests.samples import write_log
from tunemart.llm import queries
from tunemart.sources.scratch import materialize

# The last three column names deliberately collide with the operators' internal columns.
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "document string, row_hash string, copies string"
)


def write_corpus(data_dir, documents, labels, benchmark):
    write_log(data_dir / "documents.parquet", documents, DOCUMENTS_SCHEMA)
    write_log(data_dir / "labels.parquet", labels, "doc_id long, toxic int")
    write_log(data_dir / "benchmark.parquet", benchmark, "item_id long, text string")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    passage = generate_text(rng, 20)
    texts = {
        n: generate_text(rng, 80) + " grubsnout" * 3 * (n % 5 == 1) for n in range(200)
    }
    texts |= {
        200: texts[0].replace("a", "A"),
        201: f"{texts[2][:99]} {passage}.",
        202: passage,
    }
    texts |= {
        203: None,
        204: "",
        205: generate_text(rng, 3_000),
        None: generate_text(rng, 50),
    }
    documents = [
        (
            n,
            text,
            None,
            rng.choice(["a", "b", None]),
            text and len(text) or 0,
            "x",
            "y",
            "z",
        )
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 5 == 1)) for n in range(150)]
    data_dir = write_corpus(
        tmp_path, [*documents, documents[3]], labels, [(1, passage)]
    )

    docs = queries.table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert ", ".join(map(" ".join, docs.dtypes)) == DOCUMENTS_SCHEMA.replace(
            "long", "bigint"
        )
        docs = materialize(stage(spark, docs, data_dir))
        results.append(sort_by_repr(docs.collect()))
    non_toxic, deduped, decontaminated, mixed, tokenized = results

    expected = [row for row in documents if "grubsnout" not in (row[1] or "")]
    assert non_toxic == sort_by_repr([*expected, documents[3]])
    assert deduped == sort_by_repr(row for row in expected if row[0] not in (200, 204))
    assert {row[0] for row in set(deduped) - set(decontaminated)} == {201, 202}
    assert [(row[1], row[4]) for row in set(decontaminated) - set(deduped)] == [
        (f"{texts[2][:99]} .", 101)
    ]

    def count_words(rows):
        return sum(len((row[1] or "").split()) for row in rows)

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(decontaminated), rel=0.06
    )
    assert Counter(row[0] for row in tokenized) == Counter(row[0] for row in mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, medium_dir
):
    scores = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    labelled_scores = scores.join(queries.table(spark, medium_dir, "labels"), "doc_id")
    confusion = Counter(
        map(tuple, labelled_scores.select("toxic", "predicted").collect())
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.table(spark, medium_dir, "pages").collect()
    expected = [
        (i, url, extract_article(html), len(extract_article(html)))
        for i, url, html in pages
    ]
    assert sort_by_repr(
        queries.page_texts(spark, medium_dir).collect()
    ) == sort_by_repr(expected)
