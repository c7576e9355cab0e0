"""Queries that train a model on the clean events and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.functions import events as ev
from tunemart.models import accounts, clusters, next_track, recommendations, skips
from tunemart.operators import bots, sequences
from tunemart.queries import inputs
from tunemart.rules import DEFAULT_RULES
from tunemart.schema import LISTEN_COLUMNS

# Train/test split for predictive models: train on earlier days and hold out the rest.
FIRST_HELD_OUT_DAY = 270


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four groups based on organic, completed and short listens."""
    return clusters.behaviour_clusters(inputs.clean(spark, data_dir))


def short_listen_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out listens with their skip label and predicted skip probability."""
    clean_events = inputs.clean(spark, data_dir)
    is_training = ev.day_index() < FIRST_HELD_OUT_DAY
    model = skips.fit_skip_model(clean_events.filter(is_training))
    label = ev.is_short(DEFAULT_RULES).alias("is_short")
    held_out = clean_events.filter(ev.is_listen() & ~is_training)
    return model.predict(held_out.select(*LISTEN_COLUMNS, label))


def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new tracks per user based on completed listens, excluding suspected bots."""
    is_training = ev.is_completed(DEFAULT_RULES) & (ev.day_index() < FIRST_HELD_OUT_DAY)
    listens = bots.filter_non_bot_events(
        inputs.load_binned_events(spark, data_dir), is_training
    )
    return recommendations.recommend_tracks(listens)


def next_track_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five most likely next tracks for each track."""
    transitions = sequences.build_track_transitions(inputs.clean(spark, data_dir))
    is_training = ev.day_index("next_timestamp") < FIRST_HELD_OUT_DAY
    return next_track.predict_next_tracks(transitions.filter(is_training))


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for signs of automation or account sharing against a learned baseline."""
    return accounts.account_anomaly_scores(inputs.clean(spark, data_dir))
