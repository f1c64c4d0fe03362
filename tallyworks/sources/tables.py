"""Helpers for Parquet source tables, catalog tables, JDBC tables and small lookup tables."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.errors import CheckFailed
from tallyworks.sources import storage
from tallyworks.sources.schemas import TABLE_SCHEMAS

IfExists = Literal["replace", "append", "fail"]

_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its file schema, exposing problems a declared schema would mask."""
    return spark.read.parquet(table_path(data_dir, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small lookup table embedded in the query plan, so it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _save_mode(if_exists: IfExists) -> str:
    if if_exists not in _SAVE_MODES:
        raise ValueError(
            f"if_exists must be one of {list(_SAVE_MODES)}, not {if_exists!r}"
        )
    return _SAVE_MODES[if_exists]


def read_table(
    spark: SparkSession, name: str, jdbc: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table or view from the catalog, or over JDBC if ``jdbc`` is given.

    ``jdbc`` holds Spark's JDBC options. For a large table, set ``partitionColumn``, its bounds and
    ``numPartitions`` to avoid reading it in a single task. ``name`` may be ``(SELECT ...) alias``.
    """
    if jdbc is None:
        return spark.table(name)
    return spark.read.format("jdbc").options(**jdbc, dbtable=name).load()


def _write_to_catalog(
    df: DataFrame, name: str, if_exists: IfExists, path: str | None
) -> None:
    spark = df.sparkSession
    catalog = df.sparkSession.catalog
    writer = df.write.format("parquet").mode(_save_mode(if_exists))
    if path and (if_exists == "replace" or not catalog.tableExists(name)):
        location = storage.qualify_path(spark, path)
        if if_exists != "replace" and storage.list_names(spark, location):
            # Without a metastore, a prior session's table is unregistered and would be overwritten.
            catalog.createTable(name, location, "parquet")
        else:
            writer = writer.option("path", location)
    writer.saveAsTable(name)
    if not catalog.tableExists(name):
        raise CheckFailed(f"the table {name} is not in the catalog after loading")


def write_table(
    df: DataFrame,
    name: str,
    if_exists: IfExists = "replace",
    *,
    path: str | None = None,
    jdbc: Mapping[str, str] | None = None,
) -> int:
    """Write to a catalog or JDBC table, and return the table's row count after the write.

    A catalog table stores its Parquet files at ``path``, or in the warehouse by default. Appends
    to an existing table use that table's current location.
    """
    if jdbc is None:
        _write_to_catalog(df, name, if_exists, path)
    else:
        df.write.format("jdbc").mode(_save_mode(if_exists)).options(
            **jdbc, dbtable=name
        ).save()
    return read_table(df.sparkSession, name, jdbc).count()
