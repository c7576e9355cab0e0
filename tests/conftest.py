import os
from pathlib import Path

import pytest

from tests import samples
from tunemart.schema import EVENT_SCHEMA
from tunemart.session import build_session
from tunemart.sources.store import TableStore

# Tests run many tiny jobs, for which the optimising JIT compiler only adds overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_logs(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("empty"), samples.Logs([], [], [], [])
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, using the event schema by default."""

    def create_df(rows, schema=EVENT_SCHEMA):
        return spark.createDataFrame(samples.to_arrow_table(rows, schema))

    return create_df


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def passes_over(spark):
    """Return a helper that wraps a DataFrame and pairs it with a callable giving its scan count."""

    def track_scans(df):
        row_count = df.count()
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count

    return track_scans


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
