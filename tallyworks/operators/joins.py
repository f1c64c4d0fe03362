"""Parent-child joins, such as customers to orders, and join audits.

Null join keys never match. The child table may be arbitrarily skewed toward a single parent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column, quoted, sql
from tallyworks.operators.skew import salted_join

_JOIN_SIZE_COLUMNS = (
    "inner_rows",
    "left_join_rows",
    "full_join_rows",
    "max_rows_per_key",
)


def inner_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Inner join children to parents. No salting is needed, as AQE handles inner join skew."""
    return children.join(parents, key)


def left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children with salting. A parent without children appears once."""
    return salted_join(children, parents, key, "right")


def full_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Full outer join parents and children with salting, keeping unmatched rows of both."""
    return salted_join(children, parents, key, "full")


def find_unmatched_rows(
    parents: DataFrame, children: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the parents without children and the children without a parent."""
    unmatched_parents = parents.join(
        children.select(quoted(key)).distinct(), key, "left_anti"
    )
    return unmatched_parents, salted_join(
        children, parents.select(quoted(key)), key, "left_anti"
    )


def audit_join_cardinality(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with the inner, left and full join sizes, unmatched counts and fan-out.

    Sizes are computed by multiplying per-key row counts, so this is safe on a join too large to
    run. A size that overflows 64 bits is null, but ``fan_out`` still indicates its magnitude.
    """

    def tag_join_keys(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(as_column(key), F.lit(is_left)).toDF("key", "is_left")

    return (
        tag_join_keys(left, True)
        .union(tag_join_keys(right, False))
        .groupBy("key")
        .agg(*sql("count_if(is_left) AS lefts", "count_if(NOT is_left) AS rights"))
        .selectExpr(
            "*", "if(key IS NULL, 0, CAST(lefts AS decimal(17,0)) * rights) AS pairs"
        )
        .selectExpr(
            "coalesce(sum(lefts), 0) AS left_rows",
            "coalesce(sum(rights), 0) AS right_rows",
            "count(key) FILTER (WHERE lefts > 0) AS left_keys",
            "count(key) FILTER (WHERE rights > 0) AS right_keys",
            "coalesce(sum(pairs), 0) AS inner_rows",
            "coalesce(sum(lefts) FILTER (WHERE pairs = 0), 0) AS unmatched_left",
            "coalesce(sum(rights) FILTER (WHERE pairs = 0), 0) AS unmatched_right",
            "inner_rows + unmatched_left AS left_join_rows",
            "left_join_rows + unmatched_right AS full_join_rows",
            "coalesce(max(pairs), 0) AS max_rows_per_key",
            "try_divide(double(left_join_rows), left_rows) AS fan_out",
        )
        .withColumns(
            {name: F.expr(f"try_cast({name} AS bigint)") for name in _JOIN_SIZE_COLUMNS}
        )
    )


def audit_row_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return distinct key counts and row counts for ``left``, ``right`` and their left join."""
    return audit_join_cardinality(left, right, key).selectExpr("""
        stack(3, 'left', left_keys, left_rows,
                 'right', right_keys, right_rows,
                 'left_join', left_keys, left_join_rows) AS (side, distinct_keys, total_rows)
    """)


def reconcile_join_total(
    joined: DataFrame, source: DataFrame, cents: Column
) -> DataFrame:
    """Return one row comparing the monetary totals of a join and its expected ``source`` rows.

    Select ``source`` with semi joins, which can't duplicate rows, and never from the join result.
    A higher joined total indicates fan-out, and a lower one indicates dropped rows.
    """
    combined = joined.select(cents, F.lit(0)).union(source.select(F.lit(0), cents))
    return combined.toDF("joined_cents", "source_cents").selectExpr(
        "coalesce(sum(joined_cents), 0) / 100 AS joined_total",
        "coalesce(sum(source_cents), 0) / 100 AS source_total",
        "coalesce(sum(joined_cents), 0) = coalesce(sum(source_cents), 0) AS totals_agree",
    )
