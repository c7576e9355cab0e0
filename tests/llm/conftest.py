import os
from pathlib import Path

import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions to limit Python task start-up cost but still test boundaries."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "3")
    yield
    spark.conf.set(config_key, original_value)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
