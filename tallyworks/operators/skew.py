"""Data skew mitigation, mainly for joins where one key accounts for a large fraction of the rows.

Adaptive query execution can't split the null-supplying side of an outer join, or a join whose other
side comes directly from an aggregate. Both are common here, so hot keys are salted.
"""

import math
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import materialize

JoinType = Literal["inner", "left", "right", "full", "left_semi", "left_anti"]

_FIELD_BYTES = 8
_MAX_HOT_KEYS = 5_000
_SALTS_PER_TASK = 4
_MIN_TASK_BYTES = 128 * 1024
_SKETCH_SHARES = 1_024


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition before expensive per-row work, unless the scan is already parallel enough.

    A table with a file or a full split per core is returned as is, so large data is never shuffled.
    """
    spark = df.sparkSession
    size_bytes = _estimated_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(size_bytes // _MIN_TASK_BYTES, num_cores)
    if num_tasks < 2 or size_bytes >= num_cores * spark._jconf.filesMaxPartitionBytes():
        return df
    return (
        df
        if len(df.inputFiles()) >= num_tasks
        else df.repartition(num_tasks, as_column(unique_key))
    )


def group_by_shard(df: DataFrame, *group_cols: ColumnOrName) -> GroupedData:
    """Group for stage one of a two-stage sketch aggregation; the caller merges each group's shards.

    Each task reads one split, as in any scan. Even with a million splits, no task in either stage
    merges more than about a thousand sketches per group.
    """
    return df.groupBy(
        *group_cols, (F.spark_partition_id() % _SKETCH_SHARES).alias("_share")
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[object, float]:
    """Map each key that would fill at least half a shuffle partition to its fraction of the rows.

    Makes one pass over the key column using bounded-size frequent-items sketches. The most frequent
    keys are found per shard, and their counts are summed across shards.
    """
    max_keys = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
    keys_df = df.select(as_column(key).alias("key")).filter("key IS NOT NULL")
    shards_df = group_by_shard(keys_df).agg(
        F.count("*").alias("rows"),
        F.expr(
            f"approx_top_k(key, {max_keys}, {max(4 * max_keys, 1000)}) AS commonest"
        ),
    )
    # The null item holds the total row count, so it always sorts first.
    counts_expr = "inline(array_append(commonest, struct(NULL AS item, rows AS count)))"
    totals_df = (
        shards_df.selectExpr(counts_expr)
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = totals_df.orderBy(F.desc("count"), "item").take(max_keys + 1)
    total_rows = top_counts[0]["count"] if top_counts else 0
    return {
        value: count / total_rows
        for value, count in top_counts[1:]
        if count * max_keys >= total_rows
    }


def _salt_count(
    join_key: Column, hot: Mapping[object, float], num_partitions: int
) -> Column:
    """Return a key's salt count: a power of two scaled to its row fraction if hot, otherwise 1."""
    keys_by_salt_count: dict[int, list] = {}
    for value, fraction in hot.items():
        min_salts = math.ceil(fraction * num_partitions * _SALTS_PER_TASK)
        keys_by_salt_count.setdefault(2 ** (min_salts - 1).bit_length(), []).append(
            value
        )
    return F.coalesce(
        *(
            F.when(join_key.isin(keys), count)
            for count, keys in keys_by_salt_count.items()
        ),
        F.lit(1),
    )


def _deterministic_salt(df: DataFrame, join_key: str) -> Column:
    """Return a hash that varies across rows with the same key and is stable across task retries.

    The leading columns usually include a unique ID; the partition ID spreads exact duplicates.
    """
    non_key_cols = [
        f.name
        for f in df.schema
        if f.name != join_key and isinstance(f.dataType, AtomicType)
    ]
    return F.hash(F.spark_partition_id(), *map(as_column, non_key_cols[:2]))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: JoinType = "inner",
    hot: Mapping[object, float] | None = None,
) -> DataFrame:
    """Return the rows of ``fact_df.join(lookup_df, join_key, how)``, salting skewed fact keys.

    Uses a plain join if Spark will broadcast the lookup or ``fact_df`` is itself within the
    broadcast threshold. Otherwise each hot key is split into salt buckets well below the average
    partition size, and its lookup row is replicated to each bucket, for a few replicas per task
    overall. Null keys never match, so they are distributed without replication. Pass the result of
    ``find_hot_keys`` as ``hot`` if it is cheaper to compute elsewhere.
    """
    preserves_lookup = how in ("right", "full")
    if (not preserves_lookup and fits_broadcast(lookup_df)) or fits_broadcast(fact_df):
        return fact_df.join(lookup_df, join_key, how)
    hot = find_hot_keys(fact_df, join_key) if hot is None else hot
    if not hot and how in ("inner", "left_semi"):
        return fact_df.join(lookup_df, join_key, how)

    num_salts = _salt_count(
        as_column(join_key), hot, get_shuffle_partitions(fact_df.sparkSession)
    )
    is_null = F.isnull(as_column(join_key))
    # Spark can't push a filter below the salt, so first drop null keys that can't be in the result.
    fact_df = (
        fact_df if how in ("left", "full", "left_anti") else fact_df.filter(~is_null)
    )
    lookup_df = lookup_df if preserves_lookup else lookup_df.filter(~is_null)
    fact_salt = F.when(is_null, _deterministic_salt(fact_df, join_key)).otherwise(
        F.pmod(_deterministic_salt(fact_df, join_key), num_salts)
    )
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    lookup_salts = F.when(
        is_null, F.array(_deterministic_salt(lookup_df, join_key))
    ).otherwise(all_salts)
    fact_df = fact_df.withColumns({"_salt": fact_salt, "_is_fact": F.lit(True)})
    lookup_df = lookup_df.withColumn("_salt", lookup_salts).withColumn(
        "_salt", F.explode("_salt")
    )
    joined_df = fact_df.join(lookup_df, [join_key, "_salt"], how)
    if preserves_lookup:
        # A hot key always has fact rows, so its unmatched lookup replicas are salting artifacts.
        joined_df = joined_df.filter(F.isnotnull("_is_fact") | (num_salts == 1))
    return joined_df.drop("_salt", "_is_fact")


def join_aggregate(
    fact_df: DataFrame, agg_df: DataFrame, join_key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to the fact rows, avoiding the skew of a window function.

    Spark can't reliably estimate the size of an aggregate, so it is materialized and measured. If
    it is within the broadcast threshold, the fact table needs no shuffle.
    """
    if not fits_broadcast(agg_df):
        agg_df = materialize(agg_df)
        field_sizes = (
            F.octet_length(as_column(name).cast("string")) for name in agg_df.columns
        )
        row_bytes = sum(
            F.nvl(field_size, F.lit(0)) + _FIELD_BYTES for field_size in field_sizes
        )
        (size_bytes,) = agg_df.agg(F.sum(row_bytes)).first()
        broadcast_threshold = fact_df.sparkSession._jconf.autoBroadcastJoinThreshold()
        if (size_bytes or 0) <= broadcast_threshold and how not in ("right", "full"):
            return fact_df.join(F.broadcast(agg_df), join_key, how)
    return salted_join(fact_df, agg_df, join_key, how)
