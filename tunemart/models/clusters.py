"""K-means clustering of listeners by behaviour. Unlike segments, it covers users without likes."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, var_pop

from tunemart.concurrency import run_concurrently
from tunemart.frames import spread
from tunemart.functions import events as ev
from tunemart.functions.general import sum_columns
from tunemart.functions.measures import build_measures
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.sources.scratch import checkpoint, materialize

FEATURE_COLUMNS = ("organic_listen_ratio", "completion_rate", "short_listen_rate")

# Convergence tolerance for centroid movement, relative to the features' overall standard deviation.
_TOLERANCE = 0.01

Centroid = tuple[float, ...]


def compute_listening_features(
    clean_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the organic, completed and short listen rates for each user with a listen."""
    return (
        clean_df.filter(ev.is_listen())
        .groupBy("uid")
        .agg(*build_measures(rules, *FEATURE_COLUMNS))
    )


def fit_centroids(
    features_df: DataFrame, k: int = 4, restarts: int = 3
) -> list[Centroid]:
    """Run distributed k-means ``restarts`` times and return the lowest-cost run's centroids."""
    variance = features_df.agg(
        sum_columns(var_pop(name) for name in FEATURE_COLUMNS)
    ).first()[0]
    if not variance:
        return [(0.0,) * len(FEATURE_COLUMNS)]
    # Deterministic partitioning and row order make the seeded runs reproducible.
    sorted_df = spread(features_df, "uid").sortWithinPartitions("uid")
    vectors_df = checkpoint(
        sorted_df.select(array_to_vector(array(*FEATURE_COLUMNS)).alias("features"))
    )
    # The row solver, unlike the default one, handles fewer distinct points than clusters.
    params = {"k": k, "solver": "row", "tol": _TOLERANCE * variance**0.5, "maxIter": 50}
    estimators = (KMeans(seed=seed, **params) for seed in range(restarts))
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, vectors_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def assign_clusters(features_df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add each user's ``cluster``, the zero-based index of the nearest centroid."""
    distances = array(
        *(
            sum_columns(
                (col(name) - coord) ** 2 for name, coord in zip(FEATURE_COLUMNS, c)
            )
            for c in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return features_df.withColumn("cluster", nearest_index.cast("int"))


def behaviour_clusters(
    clean_df: DataFrame, k: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each listener's features and assigned cluster."""
    features_df = materialize(compute_listening_features(clean_df, rules))
    return assign_clusters(features_df, fit_centroids(features_df, k))
