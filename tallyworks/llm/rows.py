"""Helpers for loading corpus tables and matching rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.skew import ensure_parallelism
from tallyworks.sources.files import counted
from tallyworks.sources.tables import load_with_file_schema
from tallyworks.sources.workspace import materialize

# Keeps a broadcast under about 100 MB, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 2_000_000

NARROW_ROWS_PER_TASK = 200_000
TEXTS_PER_TASK = 5_000


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the ``documents``, ``pages`` or ``benchmark`` table with all of its columns."""
    return load_with_file_schema(spark, data_dir, name)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid conflicts with other columns."""
    projected_df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )
    return ensure_parallelism(projected_df, "doc_id")


def select_page_columns(pages: DataFrame) -> DataFrame:
    """Select only ``page_id``, ``url`` and ``html``."""
    projected_df = pages.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "string(html) html"
    )
    return ensure_parallelism(projected_df, "page_id")


def text_key() -> Column:
    """Return a text hash that distinguishes documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def materialize_and_coalesce(
    df: DataFrame, rows_per_task: int = NARROW_ROWS_PER_TASK
) -> DataFrame:
    """Materialize ``df`` to shared storage and coalesce it based on its row count.

    Many steps filter out most of their input but would otherwise inherit its partition count.
    """
    df, get_row_count = counted(df)
    materialized_df = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return materialized_df.coalesce(
        max(get_row_count() // rows_per_task + 1, parallelism)
    )


def with_join_hint(keys: DataFrame) -> DataFrame:
    """Hint a narrow, materialized DataFrame as a hash join's build side to avoid sorting text.

    Triggers a count. Uses a broadcast join up to ``MAX_BROADCAST_ROWS``, else a shuffle hash join.
    """
    return keys.hint(
        "broadcast" if keys.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``docs`` with ``keys`` on ``doc_id`` (null-safe) and ``text_key``."""
    keys = keys.select(
        F.col("doc_id").alias("wanted_id"), F.col("text_key").alias("wanted_key")
    )
    id_matches = F.col("doc_id").cast("long").eqNullSafe(keys["wanted_id"])
    return docs.join(keys, id_matches & (text_key() == keys["wanted_key"]), how)
