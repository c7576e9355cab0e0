"""Mix sources to target weights with balanced sampling (cube method; Deville and Tillé, 2004).

Each document is repeated according to its source's sampling rate: the integer part gives the
guaranteed copies, and the fractional part is the probability of one more. Independent Bernoulli
sampling would miss the targets due to variance. The *flight phase* instead drives the
probabilities to 0 or 1 with unbiased random steps that preserve each source's expected word and
document counts. The *landing phase* rounds the few that remain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tunemart.frames import union_by_name
from tunemart.llm.rows import row_hash, take_rows
from tunemart.llm.tasks import map_texts
from tunemart.llm.words import count_words
from tunemart.scaling.ranking import with_rank
from tunemart.sources.scratch import materialize

# The landing phase enumerates all possible roundings of up to this many documents.
LANDING_UNITS = 12

_TOLERANCE = 1e-9
_OVERSIZE_FACTOR = 2
# Landing phase penalty per extra or missing document, as a fraction of the mean document size.
_DOCUMENT_COST = 0.02
_IS_UNDECIDED = "chance > 0 AND chance < 1"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weight`` is an expression over ``source`` and ``rank``, the source's 1-based position in
    code point order with nulls last. A budget of ``scale`` times the corpus word count is
    allocated by weight. Each source is capped at ``max_epochs`` times its own word count, and the
    excess is redistributed. A task balances about ``block_docs`` documents at a time.
    """

    weight: Column
    scale: float = 1.0
    max_epochs: int = 1
    block_docs: int = 2048
    seed: int = 0


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Build a ``MixConfig.weight`` expression that assigns weights to sources round-robin."""
    return get(
        lit(list(map(float, weights))), ((col("rank") - 1) % len(weights)).cast("int")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each (doc_id, text, source) row in the mix.

    Returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace),
    ``source_size``, the source's ``target`` and ``copies``. Each source deviates from its target
    by less than its largest document, typically by a few words. The plan is deterministic.

    Null text has size 0, and a null source is treated as its own source. Sources with no words or
    no weight contribute nothing. IDs may be null or duplicated; copies are split evenly across
    identical rows. Other columns are only used to distinguish rows.
    """
    occurrence = col("repeat")
    row_count = col("rows")
    copies = col("copies")
    row_copies = floor(copies / row_count) + (occurrence <= copies % row_count).cast(
        "long"
    )
    exploded = _sample_units(docs, config).withColumn(
        "repeat", explode(sequence(lit(1), row_count))
    )
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", row_copies.alias("copies")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated according to ``plan_mix``."""
    return take_rows(docs, _sample_units(docs, config))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` remain undecided.

    Preserves each probability in expectation, as well as the word and document totals. ``sizes``
    must be sorted descending: large documents are resolved first because small ones cause less
    rounding error in the landing phase.
    """
    probs = _snap_to_integers(probs)
    while len(undecided := _undecided_indices(probs)) > LANDING_UNITS:
        groups, direction = _null_space_moves(undecided, probs, sizes)
        current = probs[groups]
        magnitude = np.abs(direction)
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / magnitude
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / magnitude
            ).min(axis=1)
        step = np.where(
            rng.random(len(groups)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        probs[groups] = _snap_to_integers(current + step[:, None] * direction)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities, minimizing the error in the word and document totals."""
    undecided = _undecided_indices(probs)
    probs = probs.copy()
    if len(undecided):
        roundings = (
            rng.permutation(1 << len(undecided))[:, None] >> np.arange(len(undecided))
            & 1
        )
        deltas = roundings - probs[undecided]
        word_error = np.abs(deltas @ sizes[undecided]) / max(sizes[undecided].mean(), 1)
        cost = word_error + _DOCUMENT_COST * np.abs(deltas.sum(axis=1))
        probs[undecided] = roundings[np.argmax(cost <= cost.min() + _TOLERANCE)]
    return probs


def _sample_units(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one sampling unit per distinct row, with its ``rows`` count and total ``copies``."""
    key_cols = ["doc_id", "row_hash", "source"]
    keyed = docs.select("doc_id", "source", "text", row_hash(docs).alias("row_hash"))
    word_counts = map_texts(
        keyed, lambda texts: {"size": count_words(texts)}, "size long", key_cols
    )
    units = materialize(
        word_counts.groupBy(*key_cols, "size").agg(count("*").alias("rows"))
    )
    sources = materialize(
        _compute_source_targets(units, config).withColumnRenamed("source", "name")
    )

    expected_copies = col("rows") * coalesce(
        try_divide("target", "source_size"), lit(0)
    )
    units = units.join(sources, col("source").eqNullSafe(col("name"))).drop("name")
    units = units.withColumns(
        {"certain": floor(expected_copies), "chance": expected_copies % 1}
    )
    # Merge each source's undecided units into fewer blocks per round. The landing phase runs
    # once a single block remains.
    fan_in = max(config.block_docs // LANDING_UNITS, 2)
    max_blocks = sources.agg(F.max("blocks")).first()[0] or 1
    decided_dfs = []
    while max_blocks > 1:
        balanced = materialize(_balance_blocks(units, config.seed))
        decided_dfs.append(balanced.filter(f"NOT ({_IS_UNDECIDED})"))
        units = balanced.filter(_IS_UNDECIDED).withColumn(
            "blocks", ceil(col("blocks") / fan_in)
        )
        max_blocks = -(-max_blocks // fan_in)
    sampled = union_by_name(*decided_dfs, _balance_blocks(units, config.seed))
    return sampled.withColumn("copies", col("certain") + col("chance").cast("long"))


def _compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's word count, target word count and number of balancing blocks."""
    totals = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / config.block_docs).alias("blocks"),
    )
    sources = with_rank(materialize(totals), asc_nulls_last("source"))
    weight = greatest(config.weight.cast("double"), lit(0.0))
    max_words = col("source_size") * float(config.max_epochs)

    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    level = 0.0
    while True:
        is_capped = weight * level > max_words
        remaining_budget = F.sum("source_size") * config.scale - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(weight * level, max_words).alias("target")
    return sources.select("source", "source_size", target, "blocks")


def _balance_blocks(units: DataFrame, seed: int) -> DataFrame:
    """Run the flight phase on every block, then the landing phase for single-block sources."""

    def balance_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("row_hash", "ascending")])
        rng = np.random.default_rng(block["block"][0].as_py() % (1 << 64))
        sizes = block["size"].to_numpy()
        probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if block["blocks"][0].as_py() == 1:
            probs = run_landing_phase(probs, sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    block_index = pmod("row_hash", "blocks")
    block_key = xxhash64("source", isnull("source"), "blocks", block_index, lit(seed))
    keyed = units.withColumn("block", block_key)
    return keyed.groupBy("source", "block").applyInArrow(balance_block, keyed.schema)


def _null_space_moves(
    undecided: np.ndarray, probs: np.ndarray, sizes: np.ndarray
) -> tuple:
    """Return disjoint groups of undecided documents and directions that preserve both totals."""
    max_size = sizes[undecided[0]]
    other_sizes = sizes[undecided[1:]]
    if (
        max_size > _OVERSIZE_FACTOR * other_sizes[LANDING_UNITS - 1]
        and other_sizes[0] > other_sizes[-1]
    ):
        # An oversized document can only be offset by adjusting all the others together.
        variances = probs[undecided[1:]] * (1 - probs[undecided[1:]])
        mean = np.average(other_sizes, weights=variances)
        slope = (max_size - mean) / (variances @ (other_sizes - mean) ** 2)
        return (
            undecided[None],
            np.append(
                1, -variances * (1 / variances.sum() + slope * (other_sizes - mean))
            )[None],
        )
    # With two constraints, any three documents have a null-space direction, so many triples can
    # be updated at once.
    num_triples = len(undecided) // 6
    triples = np.column_stack(
        [undecided[: 2 * num_triples].reshape(-1, 2), undecided[-num_triples:]]
    )
    direction = np.cross(sizes[triples], np.ones(3))
    direction[~direction.any(axis=1)] = 1, -1, 0
    return triples, direction


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _snap_to_integers(probs: np.ndarray) -> np.ndarray:
    return np.where(np.abs(probs - probs.round()) < _TOLERANCE, probs.round(), probs)
