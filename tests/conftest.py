"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import build_session
from tallyworks.sources.tables import create_literal_table
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone that observes DST; results must not depend on the zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def configured(
    spark: SparkSession,
) -> Callable[[dict[str, str]], AbstractContextManager]:
    """Return a context manager factory that temporarily overrides Spark settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def as_if_large(configured: Callable) -> Iterator[None]:
    """Force small inputs through the code paths used for large data."""
    with configured(awkward_tables.LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows; single-column rows may be given as scalars."""

    def create_df(schema: str, rows: Sequence = ()) -> DataFrame:
        return create_literal_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, ties, hot keys and boundary values."""
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty source tables."""
    return awkward_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
