"""Helpers that read scan counts and shuffle metrics from a query's executed plan."""

from random import Random

from pyspark.sql import DataFrame

from tests.samples import Event, listen


def generate_listens(catalogue: int = 50) -> list[Event]:
    """Generate time-ordered listens for 50 users and ``catalogue`` tracks, with random IDs."""
    rng = Random(0)
    user_ids = [rng.getrandbits(32) for _ in range(50)]
    tracks = [(rng.getrandbits(32), rng.randint(60, 600)) for _ in range(catalogue)]
    return [
        listen(rng.choice(user_ids), 5 * i, item_id, rng.choice((0, 50, 100)), length)
        for i, (item_id, length) in enumerate(rng.choices(tracks, k=40_000))
    ]


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleBytesWritten") -> int:
    """Execute a query and sum a metric across all of its shuffle exchanges."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a query and return the number of shuffle records written."""
    return sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_scans(df: DataFrame) -> int:
    """Execute a query and count the file scans in its final plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0].count("FileScan")
