"""An additive log-odds model for skip prediction.

The log-odds of a short listen are the sum of a source effect, a user effect and a track effect.
The effects are fitted sequentially, each by a grouped aggregation over the residuals of the
previous ones, so the model has no parameter vector that must fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log

from tunemart.functions import events as ev
from tunemart.functions.general import sum_columns
from tunemart.functions.measures import build_measures
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.sources.scratch import materialize

FACTORS = ("is_organic", "uid", "item_id")


@dataclass(frozen=True)
class SkipModel:
    """A fitted skip model, with one lookup table per factor from value to log-odds ``effect``."""

    effects: dict[str, DataFrame]

    def predict(self, listens_df: DataFrame) -> DataFrame:
        """Add the skip ``probability``. Unseen users and tracks contribute a zero effect."""
        joined_df = listens_df
        for factor, effect_df in self.effects.items():
            joined_df = joined_df.join(
                effect_df.toDF(factor, f"{factor}_effect"), factor, "left"
            )
        terms = (coalesce(f"{factor}_effect", lit(0.0)) for factor in self.effects)
        probability = 1 / (1 + exp(-sum_columns([lit(0.0), *terms])))
        return joined_df.select(*listens_df.columns, probability.alias("probability"))


def fit_skip_model(
    clean_df: DataFrame, rules: Rules = DEFAULT_RULES, prior_listens: float = 8.0
) -> SkipModel:
    """Fit the skip model on the listen events in ``clean_df``.

    Each user and track is smoothed with ``prior_listens`` pseudo-observations at the predicted
    skip rate, which shrinks the effects of rarely seen ones towards zero.
    """
    grouped_listens = clean_df.filter(ev.is_listen()).groupBy(*FACTORS)
    counts_df = materialize(
        grouped_listens.agg(*build_measures(rules, "listens", "short_listens"))
    )
    model = SkipModel({})
    for factor in FACTORS:
        effect_df = (
            model.predict(counts_df)
            .groupBy(factor)
            .agg(_effect(prior_listens).alias("effect"))
        )
        model = SkipModel({**model.effects, factor: materialize(effect_df)})
    return model


def _effect(prior_listens: float) -> Column:
    """Build an aggregate for the log odds ratio of a group's smoothed to predicted skip rate."""
    listens = F.sum("listens")
    predicted = F.sum(col("probability") * col("listens")) / listens
    observed = (F.sum("short_listens") + prior_listens * predicted) / (
        listens + prior_listens
    )
    return log(observed / (1 - observed)) - log(predicted / (1 - predicted))
