"""A first-order Markov model for next-track prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from tunemart.scaling.ranking import top_per_group
from tunemart.sources.scratch import materialize


def predict_next_tracks(
    transitions_df: DataFrame, k: int = 5, prior_steps: float = 20.0
) -> DataFrame:
    """Return the ``k`` most likely next tracks for each source track, with their probabilities.

    Transition counts are smoothed with ``prior_steps`` pseudo-counts distributed by global
    popularity, so rarely played tracks fall back to popular ones. Unobserved transitions rank by
    popularity alone, so only the ``k`` most popular tracks are needed as extra candidates.
    """
    counts_df = materialize(transitions_df.groupBy("item_id", "next_item_id").count())
    outgoing_df = counts_df.groupBy("item_id").agg(F.sum("count").alias("steps_out"))
    incoming_df = materialize(
        counts_df.groupBy("next_item_id").agg(F.sum("count").alias("steps_in"))
    )
    popular_ids = [
        row[0] for row in incoming_df.orderBy(desc("steps_in"), "next_item_id").take(k)
    ]
    fallback = explode(lit(popular_ids).cast("array<bigint>")).alias("next_item_id")
    popularity = col("steps_in") / incoming_df.agg(F.sum("steps_in")).scalar()
    weighted_df = (
        counts_df.unionByName(
            outgoing_df.select("item_id", fallback, lit(0).alias("count"))
        )
        .groupBy("item_id", "next_item_id")
        .agg(F.max("count").alias("count"))
        .join(incoming_df, "next_item_id")
        .withColumn("weight", col("count") + prior_steps * popularity)
    )
    top_k_df = top_per_group(
        weighted_df, ["item_id"], [desc("weight"), "next_item_id"], k
    )
    score = (col("weight") / (col("steps_out") + prior_steps)).alias("score")
    return top_k_df.join(outgoing_df, "item_id").select(
        "item_id", "rank", "next_item_id", score
    )
