"""Shared tokenizer and input fixtures for the training-data operator tests."""

import os
from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCS


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def encode(tokenizer_path: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that maps a whole text to token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def cluttered(table: Callable) -> Callable[..., DataFrame]:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""

    def create_df(rows: Sequence, schema: str = DOCS) -> DataFrame:
        extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        return table(schema, rows).withColumns(extra_columns).repartition(3)

    return create_df


@pytest.fixture
def many_partitions(configured: Callable):
    """Disable partition coalescing and auto-broadcast joins, and use small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "4",
    }
    with configured(settings):
        yield
