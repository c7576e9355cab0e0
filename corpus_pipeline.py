"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes a Spark session, the output of the previous stage, and the data directory with
the ``labels`` and ``benchmark`` tables. Every stage except the last returns documents with any
extra columns unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tunemart.llm import decontamination, mixing, queries, simhash, toxicity
from tunemart.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic labels, all rows are kept.

    Only the text is scored. Null text is treated as empty, and duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Null and empty texts count as duplicates of each other, as do identical rows.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and recompute ``n_chars`` for the affected rows.

    Documents left with no words are dropped. Uncontaminated rows, including those with null or
    empty text, are unchanged.
    """
    benchmark = queries.table(spark, sf_dir, "benchmark")
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return decontamination.decontaminate(docs, benchmark, length_column=length_column)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source contributes its target share of words.

    Repeated rows keep their id. Null is treated as a separate source, and null text has no words.
    """
    return mixing.mix_sources(docs, queries.training_mix())


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files ordered by id (nulls last) and return each row's position in them.

    Null text is treated as empty, and duplicate rows are each written. Without an ``output_dir``,
    the files are temporary and last for the lifetime of the application.
    """
    return queries.build_token_report(docs, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``sf_dir``, materializing each as Parquet in the shared scratch folder."""
    *filter_stages, (_, encode_stage) = STAGES
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(encode_stage(spark, docs, sf_dir, output_dir))
