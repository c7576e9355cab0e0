"""A bag-of-subwords toxicity classifier (based on Joulin et al. and Bojanowski et al., 2017).

A word's embedding is the sum of its character n-gram embeddings, so an unseen misspelling shares
most of them with the intended word. A text's embedding is the mean of its word embeddings, which
a linear softmax layer maps to two class probabilities. Both layers are trained jointly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
)

from tunemart.frames import union_by_name
from tunemart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tunemart.llm.optimizer import Adam
from tunemart.llm.sampling import draw
from tunemart.llm.tasks import map_texts, split_batches
from tunemart.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from tunemart.scaling.ranking import top_per_group
from tunemart.sources.scratch import materialize

THRESHOLD = 0.5

_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 21
_BUCKETS = 1 << _BUCKET_BITS
# Odd multipliers: the first is the rolling hash base, the second mixes the hash bits.
_ROLL = np.uint64(0x100000001B3)
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
# An n-gram's learning rate is damped if its class counts are under this many standard deviations from chance.
_SIGNIFICANCE_Z_SCORE = 5
_PRIOR_OCCURRENCES = 4
_MIN_LEARNING_RATE_SCALE = 0.003


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    The sample contains at most ``rows_per_class`` full texts and ``bytes_per_class`` bytes per
    class, selected by id hash. At most ``max_subwords`` n-grams get a nonzero embedding, which
    bounds the size of the model sent to the executors.
    """

    rows_per_class: int = 5_000
    bytes_per_class: int = 16 << 20
    max_subwords: int = 50_000
    dimensions: int = 16
    steps: int = 60
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights: ``embeddings`` for the n-gram hash ``buckets``, and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # Averaging and the output layer are both linear, so n-grams can be projected first.
        margins = np.zeros(_BUCKETS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        words = _words(texts)
        word_margins = np.zeros(len(words.vocabulary))
        for word_ids, bucket_ids in _iter_subword_hashes(words):
            word_margins += np.bincount(
                word_ids, margins[bucket_ids], len(word_margins)
            )
        mean_margins = segment_sums(
            word_margins[words.codes], words.bounds
        ) / np.maximum(np.diff(words.bounds), 1)
        return _softmax(np.outer(mean_margins, [0, 1]) + self.bias)[:, 1]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic).

    Null ids and labels other than 0 and 1 are ignored. An id with both labels is toxic, and
    duplicate ids count as one example. The classes are weighted equally. If all examples are
    toxic, every text scores close to 1. If none is, or no feature separates the classes, every
    text scores close to 0.
    """
    sample = sample_labelled_docs(docs, labels, config)
    targets = sample["toxic"].to_numpy()
    buckets, lr_scales = _select_subword_features(sample, config.max_subwords)
    if targets.all() or not targets.any() or not len(buckets):
        bias = np.array([0.0, 10.0 if len(targets) and targets.all() else -10.0])
        return ToxicityModel(np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), bias)
    return ToxicityModel(
        buckets,
        *_train(_build_embedding_bags(sample, buckets), targets, lr_scales, config),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``toxicity`` score from 0 to 1 for each full text.

    The score depends only on the text, so duplicate rows score the same. Null and empty texts are
    scored from the bias alone. A ``keep`` column named ``toxicity`` is replaced.
    """
    return map_texts(
        docs, lambda texts: {"toxicity": model.scores(texts)}, "toxicity double", keep
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    packed = docs.select("text", struct("*").alias("document"))
    scored = score_toxicity(packed, model, keep=["document"])
    return scored.filter(col("toxicity") < threshold).select("document.*")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a training sample within the ``config`` limits, ordered deterministically by id hash."""
    valid_labels = materialize(
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_dfs = (valid_labels.filter(col("toxic") == label) for label in (0, 1))
    seed = lit(config.seed)
    sampled_labels = union_by_name(
        *(draw(df, config.rows_per_class, "doc_id", seed) for df in class_dfs)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = top_per_group(
        texts.join(broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"], 1
    )
    examples = materialize(
        examples.filter(octet_length("text") <= config.bytes_per_class)
    )

    remaining_bytes = [config.bytes_per_class] * 2
    cutoff_keys = [0, 0]
    sizes = examples.select("lot", "toxic", octet_length("text")).collect()
    for sample_key, label, size in sorted(sizes):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            cutoff_keys[label] = sample_key
    within_budget = col("lot") <= when(col("toxic") == 1, cutoff_keys[1]).otherwise(
        cutoff_keys[0]
    )
    return (
        examples.filter(within_budget)
        .select("lot", "toxic", "text")
        .toArrow()
        .sort_by("lot")
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NON_ALPHANUMERIC, lower=True)


def _iter_subword_hashes(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the vocabulary index and hash bucket of every n-gram."""
    delimited_words = b"".join(
        b"<%b>" % word for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(
        delimited_words.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    word_ids = np.cumsum(code_points == ord("<")) - 1
    hashes = code_points.astype(np.uint64)
    for length in range(2, _LONGEST + 1):
        hashes = hashes[:-1] * _ROLL + code_points[length - 1 :]
        if length >= _SHORTEST:
            within_word = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            yield word_ids[within_word], (
                hashes[within_word] * _SCATTER >> 64 - _BUCKET_BITS
            ).view(np.int64)


def _count_words_per_text(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, vocabulary index and count of each distinct (text, word) pair."""
    vocab_size = max(len(words.vocabulary), 1)
    pairs, counts = np.unique(
        offsets_to_segment_ids(words.bounds) * vocab_size + words.codes,
        return_counts=True,
    )
    return pairs // vocab_size, pairs % vocab_size, counts


def _select_subword_features(
    sample: pa.Table, max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most informative hash buckets and a learning rate scale for each.

    Toxic content is often a few words among hundreds. With a uniform learning rate, the model
    would overfit to the other words. Each n-gram's rate therefore grows with the size and the
    statistical significance of its frequency difference between the classes.
    """
    counts = np.zeros((2, _BUCKETS))
    for batch in split_batches(sample.to_batches(), "text"):
        words = _words(batch["text"])
        text_ids, word_ids, _ = _count_words_per_text(words)
        labels = batch["toxic"].to_numpy()[text_ids]
        vocab_size = len(words.vocabulary)
        doc_freqs = np.bincount(
            labels * vocab_size + word_ids, minlength=2 * vocab_size
        ).reshape(2, vocab_size)
        for word_ids, bucket_ids in _iter_subword_hashes(words):
            for class_counts, class_doc_freqs in zip(counts, doc_freqs):
                np.add.at(
                    class_counts, bucket_ids, class_doc_freqs[word_ids].astype(float)
                )

    seen_buckets = np.flatnonzero(counts.any(axis=0))
    clean, toxic = counts[:, seen_buckets]
    toxic_rate = (toxic.sum() + 1) / (counts.sum() + 2)
    odds_ratio = (toxic / toxic_rate + _PRIOR_OCCURRENCES) / (
        clean / (1 - toxic_rate) + _PRIOR_OCCURRENCES
    )
    chi_square = (toxic - toxic_rate * (clean + toxic)) ** 2 / (
        (clean + toxic) * toxic_rate * (1 - toxic_rate)
    )
    lr_scales = (
        np.log(odds_ratio) * np.minimum(chi_square / _SIGNIFICANCE_Z_SCORE**2, 1)
    ) ** 2
    lr_scales /= lr_scales.max(initial=0) or 1
    top_indices = np.argsort(-lr_scales, kind="stable")[
        : min(max_subwords, (lr_scales >= _MIN_LEARNING_RATE_SCALE).sum())
    ]
    return seen_buckets[top_indices], lr_scales[top_indices]


def _build_embedding_bags(
    sample: pa.Table, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix (example, subword, weight) that mean-pools embeddings per text."""
    bucket_to_subword = np.full(_BUCKETS, -1, np.int32)
    bucket_to_subword[buckets] = np.arange(len(buckets))
    entries = []
    example_offset = 0
    num_subwords = max(len(buckets), 1)
    for batch in split_batches(sample.to_batches(), "text"):
        words = _words(batch["text"])
        text_ids, word_ids, counts = _count_words_per_text(words)
        term_freqs = counts / np.diff(words.bounds)[text_ids]
        for ngram_word_ids, bucket_ids in _iter_subword_hashes(words):
            is_selected = bucket_to_subword[bucket_ids] >= 0
            ngram_counts = np.bincount(
                ngram_word_ids[is_selected], minlength=len(words.vocabulary)
            )
            subword_ids = bucket_to_subword[bucket_ids[is_selected]][
                concat_ranges(
                    lengths_to_offsets(ngram_counts)[word_ids], ngram_counts[word_ids]
                )
            ]
            flat_indices, inverse = np.unique(
                text_ids.repeat(ngram_counts[word_ids]) * num_subwords + subword_ids,
                return_inverse=True,
            )
            weights = np.bincount(inverse, term_freqs.repeat(ngram_counts[word_ids]))
            entries.append(
                (
                    flat_indices // num_subwords + example_offset,
                    flat_indices % num_subwords,
                    weights,
                )
            )
        example_offset += len(batch)
    return tuple(map(np.concatenate, zip(*entries)))


def _train(
    bags: tuple, targets: np.ndarray, lr_scales: np.ndarray, config: TrainingConfig
) -> tuple:
    """Fit the embeddings, output weights and bias by minimising class-balanced cross-entropy."""
    example_ids, subword_ids, weights = bags
    embeddings = np.zeros((len(lr_scales), config.dimensions))
    output_weights = np.random.default_rng(config.seed).normal(
        size=(config.dimensions, 2)
    )
    bias = np.zeros(2)
    lr = config.learning_rate
    optimizers = (
        Adam(embeddings, lr * lr_scales[:, None]),
        Adam(output_weights, lr),
        Adam(bias, lr),
    )
    sample_weights = 0.5 / np.bincount(targets)[targets, None]

    def sparse_matmul(values, col_indices, row_indices, num_rows):
        columns = [
            np.bincount(row_indices, weights * column[col_indices], num_rows)
            for column in values.T
        ]
        return np.stack(columns, axis=1)

    for _ in range(config.steps):
        logits = (
            sparse_matmul(
                embeddings @ output_weights, subword_ids, example_ids, len(targets)
            )
            + bias
        )
        logit_grads = (_softmax(logits) - np.eye(2)[targets]) * sample_weights
        subword_grads = sparse_matmul(
            logit_grads, example_ids, subword_ids, len(lr_scales)
        )
        gradients = (
            subword_grads @ output_weights.T,
            embeddings.T @ subword_grads,
            logit_grads.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return embeddings, output_weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
