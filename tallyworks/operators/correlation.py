"""Pairwise column correlations. Each pair uses only the rows where both values are non-null."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import quoted, sql
from tallyworks.operators.ordering import with_running_totals
from tallyworks.operators.skew import find_hot_keys, salted_join
from tallyworks.sources.tables import create_literal_table
from tallyworks.sources.workspace import materialize

PAIR_COLUMNS = ["feature_a", "feature_b"]
STRONG_CORRELATION_THRESHOLD = 0.7

# Broadcast a column's rank lookup table if it has at most this many ranks (32 MB of doubles).
MAX_BROADCAST_RANKS = 4_000_000


def _select_indexed_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select features as doubles named ``v0, v1, ...``, normalizing NaN to null and -0.0 to 0.0."""
    return df.selectExpr(
        *(
            f"nanvl(double({quoted(name)}), NULL) + 0 AS v{i}"
            for i, name in enumerate(features)
        )
    )


def _correlate(
    values_df: DataFrame, features: Sequence[str], **methods: str
) -> DataFrame:
    """Correlate all column pairs in a single aggregation, so only their moments are shuffled.

    ``methods`` maps each method name to a SQL template for the value to correlate, where ``{own}``
    is the feature's index and ``{partner}`` is the index of the other feature in the pair.
    """
    indexes = range(len(features))
    pairs = list(combinations(indexes, 2))

    def build_operand_expr(method: str, side: str, other_side: str) -> str:
        cases = (
            f"WHEN {i} THEN {methods[method].format(own=i, partner=other_side)}"
            for i in indexes
        )
        return f"CASE {side} {' '.join(cases)} END AS {method}_{side}"

    # Avoid the built-in ``corr``, which raises on a constant column in ANSI mode.
    def build_correlation_expr(method: str) -> str:
        x, y = f"{method}_a", f"{method}_b"
        return f"""
            CASE WHEN min(pearson_a) < max(pearson_a) AND min(pearson_b) < max(pearson_b)
                 THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))
            END AS {method}
        """

    correlations_df = (
        values_df.selectExpr(
            "*", f"inline(array({', '.join(map(str, pairs))})) AS (a, b)"
        )
        .selectExpr(
            "a",
            "b",
            *(
                build_operand_expr(name, *sides)
                for name in methods
                for sides in ("ab", "ba")
            ),
        )
        .dropna(subset=["pearson_a", "pearson_b"])
        .groupBy("a", "b")
        .agg(*sql("count(*) AS pairs", *map(build_correlation_expr, methods)))
    )
    pair_names_df = create_literal_table(
        values_df.sparkSession,
        ((a, b, *sorted((features[a], features[b]))) for a, b in pairs),
        "a int, b int, feature_a string, feature_b string",
    )
    return (
        pair_names_df.join(correlations_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["pairs"])
    )


def _with_ranks(values_df: DataFrame) -> DataFrame:
    """Add arrays ``r0, r1, ...`` of each value's average rank within each pair's non-null rows.

    Ranks are computed on distinct values, so a frequent value takes one row, and then joined back.
    """
    indexes = range(len(values_df.columns))
    value_counts_df = materialize(
        values_df.selectExpr("*", "posexplode(array(*)) AS (feature, value)")
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(*sql(*(f"count(v{i}) AS tied{i}" for i in indexes)))
    )
    cardinalities = dict(value_counts_df.groupBy("feature").count().collect())
    running_total_columns = {f"through{i}": f"tied{i}" for i in indexes}
    avg_ranks_sql = ", ".join(f"through{i} - (tied{i} - 1) / 2" for i in indexes)
    ranks_df = materialize(
        with_running_totals(
            value_counts_df, running_total_columns, "value", ["feature"]
        ).selectExpr("feature", "value", f"array({avg_ranks_sql}) AS ranks")
    )
    result_df = values_df
    # Join the largest lookup tables first, so rows are shuffled while they are still narrow.
    for i in sorted(indexes, key=lambda index: -cardinalities.get(index, 0)):
        join_key = f"v{i}"
        lookup_df = ranks_df.filter(f"feature = {i}").selectExpr(
            f"value AS {join_key}", f"ranks AS r{i}"
        )
        if cardinalities.get(i, 0) * len(indexes) <= MAX_BROADCAST_RANKS:
            result_df = result_df.join(F.broadcast(lookup_df), join_key, "left")
        else:
            result_df = salted_join(
                result_df,
                lookup_df,
                join_key,
                "left",
                find_hot_keys(values_df, join_key),
            )
    return result_df


def pearson_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature_a, feature_b, pairs, pearson`` for each feature pair.

    ``pearson`` is null if either feature is constant.
    """
    return _correlate(
        _select_indexed_features(df, features), features, pearson="v{own}"
    )


def spearman_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``pearson_matrix`` columns plus ``spearman``, the exact rank correlation."""
    ranked_df = _with_ranks(_select_indexed_features(df, features))
    return _correlate(
        ranked_df, features, pearson="v{own}", spearman="r{own}[{partner}]"
    )


def pivot_correlation_matrix(
    matrix_df: DataFrame, features: Sequence[str], method: str = "pearson"
) -> DataFrame:
    """Pivot pairwise correlations to a symmetric feature-by-feature matrix, e.g. for a heat map."""
    cells_df = matrix_df.selectExpr(f"""
        stack(4, feature_a, feature_b, {method}, feature_b, feature_a, {method},
                 feature_a, feature_a, 1D, feature_b, feature_b, 1D) AS (feature, partner, value)
    """)
    return (
        cells_df.groupBy("feature").pivot("partner", list(features)).agg(F.max("value"))
    )


def with_strong_rank(
    matrix_df: DataFrame,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
    top_n: int = 10,
) -> DataFrame:
    """Add ``strong_rank`` for the ``top_n`` strongly correlated pairs, by descending ``pearson``."""
    is_strong = f"abs(pearson) > {threshold}"
    order_by = f"{is_strong} DESC, round(pearson, 12) DESC, feature_a, feature_b"
    rank = F.expr(f"rank() OVER (ORDER BY {order_by})")
    return matrix_df.withColumn(
        "strong_rank", F.when(F.expr(is_strong) & (rank <= top_n), rank)
    )


def filter_strong_correlations(
    matrix_df: DataFrame,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
    top_n: int = 10,
) -> DataFrame:
    """Return only the pairs ranked by ``with_strong_rank``."""
    return with_strong_rank(matrix_df, threshold, top_n).filter(
        "strong_rank IS NOT NULL"
    )


def find_redundant_features(
    df: DataFrame,
    features_by_priority: Sequence[str],
    threshold: float = STRONG_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Mark each feature as ``kept`` or as redundant with a higher-priority retained feature."""
    matrix_df = materialize(
        pearson_matrix(df, features_by_priority).filter(f"abs(pearson) > {threshold}")
    )
    strong_pairs = {
        frozenset(pair) for pair in matrix_df.select(*PAIR_COLUMNS).collect()
    }
    retained_features, decisions = [], []
    for priority, feature in enumerate(features_by_priority, start=1):
        redundant_with = next(
            (other for other in retained_features if {other, feature} in strong_pairs),
            None,
        )
        pair = sorted((feature, redundant_with)) if redundant_with else (None, None)
        decisions.append(
            (feature, priority, redundant_with is None, redundant_with, *pair)
        )
        if redundant_with is None:
            retained_features.append(feature)
    schema = """feature string, priority int, kept boolean, redundant_with string,
                feature_a string, feature_b string"""
    return (
        create_literal_table(df.sparkSession, decisions, schema)
        .join(
            matrix_df.selectExpr(*PAIR_COLUMNS, "pearson AS correlation"),
            PAIR_COLUMNS,
            "left",
        )
        .drop(*PAIR_COLUMNS)
    )


def drop_redundant_features(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the columns that ``find_redundant_features`` marked as redundant."""
    return df.drop(*(row["feature"] for row in decisions.filter("NOT kept").collect()))
