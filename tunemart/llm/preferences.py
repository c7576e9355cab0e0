"""Format chosen/rejected conversation pairs for preference training.

Uses only Spark SQL expressions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    isnull,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tunemart.frames import (
    null_safe_semi_join,
    not_matching,
    union_by_name,
    union_with_labels,
)
from tunemart.scaling.ranking import with_rank
from tunemart.scaling.skew import skew_safe_join
from tunemart.sources.scratch import materialize

SEGMENT_TURNS = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, newline, text, ``closing``, newline.

    The loss mask covers the text and closing marker of turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Render the prefix that precedes a turn's text."""
        return concat(lit(self.opening), turn["role"], lit("\n"))

    def render_turn(self, turn: Column) -> Column:
        """Render a single turn, including its header and closing marker."""
        return concat(self.header(turn), turn["text"], lit(self.closing + "\n"))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, lambda turn: self.render_turn(turn)), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the code point spans of ``render(turns)`` that contribute to the loss."""

        def accumulate_spans(acc, turn):
            start = acc["length"] + F.length(self.header(turn))
            length = acc["length"] + F.length(self.render_turn(turn))
            span = struct(start.alias("start"), (length - 1).alias("end"))
            spans = when(
                turn["role"] == self.trained_role, array_append(acc["spans"], span)
            )
            return struct(
                length.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
            )

        acc_type = "struct<length: long, spans: array<struct<start: long, end: long>>>"
        return aggregate(
            turns, struct(lit(0), array()).cast(acc_type), accumulate_spans
        )["spans"]

    def disarm(self, content: Column) -> Column:
        """Escape template markers in ``content`` by inserting a space, preventing turn injection."""
        for marker in filter(None, (self.opening, self.closing)):
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build preference pairs by matching two (conv_id, turn, role, text) tables on ``conv_id``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``,
    with its length in ``prompt_turns``. The remaining turns form the ``chosen`` and ``rejected``
    completions, with loss spans in ``chosen_mask`` and ``rejected_mask``. Identical conversations
    have empty completions; a conversation present on only one side has an empty prompt.

    Each output row holds up to ``segment_turns`` turns per side, so nearly all pairs fit in one
    row with ``segment`` 0. Longer pairs span multiple rows; concatenate the segments to recover
    each full string. This avoids loading a very large conversation into a single task.

    Turn numbers are only used for ordering within a side. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are dropped. Null text becomes an empty string and
    a null role becomes ``unknown_role``. Null IDs are treated as one conversation. Other columns
    are ignored, and empty inputs produce no pairs.
    """
    turns_by_side = {
        side: _prepare_turns(df, template)
        for side, df in zip(_SIDES, (chosen, rejected))
    }
    turns = union_with_labels("side", turns_by_side)
    oversized_sides = (
        turns.groupBy("conv_id", "side").count().filter(col("count") > segment_turns)
    )
    long_conv_ids = materialize(oversized_sides.select("conv_id").distinct())
    unsegmented_turns = not_matching(turns, long_conv_ids).withColumn(
        "segment", lit(0).cast("long")
    )
    paired = _collect_segments(unsegmented_turns).withColumn("fork", col("segment"))
    if not long_conv_ids.isEmpty():
        segmented_turns = _assign_segments(
            null_safe_semi_join(turns, long_conv_ids), segment_turns
        )
        paired = union_by_name(
            paired, _with_first_divergence(_collect_segments(segmented_turns))
        )
    prefix_length = (
        when(col("segment") > col("fork"), 0)
        .when(col("first_difference") > 0, col("first_difference") - 1)
        .otherwise(size("chosen"))
    )
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in _SIDES
    }
    return paired.withColumn("prompt_turns", prefix_length).select(
        "conv_id",
        "segment",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _prepare_turns(df: DataFrame, template: ChatTemplate) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit(template.unknown_role))
    text = coalesce(col("text").cast("string"), lit(""))
    turn = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long").alias("number"),
        template.disarm(role).alias("role"),
        template.disarm(text).alias("text"),
    )
    return df.select("conv_id", turn.alias("turn"))


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Deduplicate turns and assign each a ``segment`` based on its position within its side."""
    group_key = struct("conv_id", "side").alias("owner")
    ranked = with_rank(materialize(turns.distinct()), "conv_id", "side", "turn").select(
        "*", group_key
    )
    min_ranks = ranked.groupBy("owner").agg(F.min("rank").alias("first"))
    segment = floor((col("rank") - col("first")) / segment_turns).alias("segment")
    return skew_safe_join(ranked, min_ranks, "owner").select(*turns.columns, segment)


def _with_first_divergence(segments: DataFrame) -> DataFrame:
    """Add ``fork``, the first segment in which a pair's sides differ, or null if they never do."""
    segments = materialize(segments)
    divergences = (
        segments.filter("first_difference > 0")
        .groupBy(col("conv_id").alias("forked_id"))
        .agg(F.min("segment").alias("fork"))
    )
    join_condition = col("conv_id").eqNullSafe(col("forked_id"))
    return skew_safe_join(segments, divergences, join_condition, "left").drop(
        "forked_id"
    )


def _collect_segments(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns, with the 1-based index of the first mismatch (0 if none)."""
    sorted_turns = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in _SIDES
    )
    turn_matches = zip_with(
        *_SIDES,
        lambda left, right: _turn_content(left).eqNullSafe(_turn_content(right)),
    )
    segments = turns.groupBy("conv_id", "segment").agg(*sorted_turns)
    return segments.withColumn(
        "first_difference", array_position(turn_matches, False).cast("int")
    )


def _turn_content(turn: Column) -> Column:
    return array(turn["role"], turn["text"])
