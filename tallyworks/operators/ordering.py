"""Row numbers, running totals and forward fill over a global ordering.

A window that is unpartitioned, or has one huge partition, sorts everything in a single task. These
operators split the data into ranges processed in parallel, and share only one summary per range.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, literal_array
from tallyworks.operators.skew import group_by_shard
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.workspace import materialize

# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 20_000


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number and, optionally, the row count in the column named by ``total``.

    End ``order_by`` with a unique column. That makes the result deterministic, and lets a heavily
    skewed value be split across range partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, min_row_id, partition_size in partition_stats:
        offsets[partition_id] = row_count + 1 - min_row_id
        row_count += partition_size
    new_cols = {
        output_col: F.get(literal_array(offsets, "bigint"), "_range") + F.col("_slot")
    }
    if total:
        new_cols[total] = F.lit(row_count).cast("bigint")
    return partitioned.withColumns(new_cols).drop("_range", "_slot")


def _with_range_bucket(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``_slice``, the index of roughly equal-sized range buckets in ``order_by`` order.

    Boundaries are quantiles of the per-shard quantiles, so a bucket is no larger than it would be
    if every shard were the size of the largest.
    """
    num_buckets = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    sort_key = as_column(order_by)
    probabilities = literal_array(
        (n / num_buckets for n in range(1, num_buckets)), "double"
    )
    midpoints = literal_array(
        ((n + 0.5) / num_buckets for n in range(num_buckets)), "double"
    )
    shard_quantiles = group_by_shard(df).agg(
        F.percentile_approx(sort_key, midpoints, 4 * num_buckets).alias("marks")
    )
    bounds_agg = F.percentile_approx("mark", probabilities, 4 * num_buckets).cast(
        "array<string>"
    )
    (bound_values,) = (
        shard_quantiles.select(F.explode("marks").alias("mark")).agg(bounds_agg).first()
    )
    bounds = literal_array(
        bound_values or [], df.schema[order_by].dataType.simpleString()
    )
    strides = literal_array(
        (2**bit for bit in reversed(range(num_buckets.bit_length()))), "int"
    )

    def bisect(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return F.when(
            F.try_element_at(bounds, candidate) < sort_key, candidate
        ).otherwise(index)

    return df.withColumn("_slice", F.aggregate(strides, F.lit(0), bisect))


def _accumulate_across_buckets(
    df: DataFrame,
    order_by: str,
    partition_by: Sequence[str],
    running_cols: Mapping[str, str],
    bucket_agg: Callable[[Column], Column],
    window_agg: Callable[[Column], Column],
    total_cols: Mapping[str, str],
) -> DataFrame:
    """Add running aggregates (``running_cols``) and whole-group aggregates (``total_cols``).

    Each bucket starts with a seed row holding the aggregate of all preceding buckets. Seed rows are
    unioned with the data, so there is no join and no limit on the number of groups.
    """
    bucketed = _with_range_bucket(df, order_by)
    sources = {
        name: as_column(name) for name in [*running_cols.values(), *total_cols.values()]
    }
    group_window = Window.partitionBy(*partition_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        bucketed.groupBy(*partition_by, "_slice")
        .agg(*(bucket_agg(column).alias(name) for name, column in sources.items()))
        .select(
            *partition_by,
            "_slice",
            F.lit(True).alias("_seed"),
            *(
                window_agg(column).over(preceding_window).alias(name)
                for name, column in sources.items()
            ),
            *(
                window_agg(sources[src]).over(group_window).alias(name)
                for name, src in total_cols.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_by, "_slice")
        .orderBy(F.desc("_seed"), as_column(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        name: window_agg(sources[src]).over(running_window)
        for name, src in running_cols.items()
    }
    total_exprs = {
        name: F.first(as_column(name)).over(running_window) for name in total_cols
    }
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(running_exprs | total_exprs)
        .filter("_seed IS NULL")
        .drop("_slice", "_seed")
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order_by: str,
    partition_by: Sequence[str] = (),
    grand_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and per-group grand totals, each given as ``{output: input}`` columns.

    ``order_by`` must be numeric or temporal, and unique within a group. ``df`` is read three times.
    """
    return _accumulate_across_buckets(
        df, order_by, partition_by, totals, F.sum, F.sum, grand_totals or {}
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the last preceding non-null value. Leading nulls are left unchanged.

    ``order_by`` must be numeric or temporal, and unique within a group. Full rows are shuffled
    once; two additional passes read only the columns involved.
    """

    def get_last_in_bucket(column: Column) -> Column:
        return F.max_by(column, F.when(F.isnotnull(column), as_column(order_by)))

    def get_last_in_window(column: Column) -> Column:
        return F.last(column, ignorenulls=True)

    fill_cols = {name: name for name in columns}
    return _accumulate_across_buckets(
        df,
        order_by,
        partition_by,
        fill_cols,
        get_last_in_bucket,
        get_last_in_window,
        {},
    )
