"""Scalable exact quantiles, linearly interpolated at position p(n-1).

Spark's built-in exact ``percentile`` holds every distinct value of a group in one task's memory.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column, quoted, sql
from tallyworks.operators.ordering import with_running_totals
from tallyworks.operators.skew import group_by_shard
from tallyworks.sources.workspace import materialize

# The first histogram is logarithmic because the range is unknown; later ones are linear.
_BINS_PER_DOUBLING = 64
_BINS_PER_REFINEMENT = 8192

# A KLL sketch of size k has a rank error of factor / k ** exponent.
_KLL_FACTOR, _KLL_EXPONENT = 2.296, 0.9723
_KLL_SIZES = range(8, 65_536)


class _Bin(NamedTuple):
    """A histogram bin of ``size`` values in ``[low, high]``, preceded by ``before`` values."""

    column: int
    low: float
    high: float
    size: int
    before: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bin's bounds determine it, otherwise ``None``."""
        if self.low == self.high or rank == self.before:
            return self.low
        return self.high if rank == self.before + self.size - 1 else None

    def membership(self) -> str:
        """Return a SQL predicate that matches the values in this bin."""
        return f"v{self.column} >= {self.low!r}D AND v{self.column} <= {self.high!r}D"


def to_decimal_fraction(number: float) -> Fraction:
    """Convert a float's decimal representation to a ``Fraction`` for exact arithmetic."""
    return Fraction(repr(number))


def _collect_child_bins(
    binned: DataFrame, parents: Sequence[_Bin]
) -> dict[_Bin, list[_Bin]]:
    """Aggregate ``parent, value, cell`` rows and collect the sorted child bins of each parent."""
    counts = binned.groupBy("parent", "cell").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    child_bins = defaultdict(list)
    for index, low, high, size in sorted(counts.drop("cell").collect()):
        parent = parents[index]
        siblings = child_bins[parent]
        rank_offset = (
            siblings[-1].before + siblings[-1].size if siblings else parent.before
        )
        siblings.append(_Bin(parent.column, low, high, size, rank_offset))
    return child_bins


def _build_coarse_bins(values: DataFrame) -> list[list[_Bin]]:
    root_bins = [
        _Bin(index, -math.inf, math.inf, 0, 0) for index in range(len(values.columns))
    ]
    magnitude = f"floor(log2(abs(value)) * {_BINS_PER_DOUBLING})"
    binned = (
        values.selectExpr("posexplode(array(*)) AS (parent, value)")
        .filter("abs(value) < double('inf')")
        .withColumn("cell", F.expr(f"2 * {magnitude} + int(value < 0)"))
    )
    child_bins = _collect_child_bins(binned, root_bins)
    return [child_bins[root] for root in root_bins]


def _refine_bins(values: DataFrame, parents: Sequence[_Bin]) -> dict[_Bin, list[_Bin]]:
    stack_args = ", ".join(
        f"{index}, if({bin_.membership()}, v{bin_.column}, NULL), {bin_.low!r}D, {bin_.high!r}D"
        for index, bin_ in enumerate(parents)
    )
    binned = (
        values.filter(" OR ".join(bin_.membership() for bin_ in parents))
        .selectExpr(
            f"stack({len(parents)}, {stack_args}) AS (parent, value, low, high)"
        )
        .filter("value IS NOT NULL")
        .withColumn(
            "cell",
            F.expr(f"floor((value - low) / (high - low) * {_BINS_PER_REFINEMENT})"),
        )
    )
    return _collect_child_bins(binned, parents)


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    return next(bin_ for bin_ in bins if rank < bin_.before + bin_.size)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's finite values; all ``None`` if it has none.

    A histogram locates the bin containing each target rank, and later passes refine only those bins
    until the values are resolved. All columns share each pass, and only bin counts are shuffled or
    collected. Monetary amounts and counts usually take two passes; the worst case is five.
    """
    if not columns:
        return {}
    values = df.selectExpr(
        *(f"double({quoted(name)}) AS v{i}" for i, name in enumerate(columns))
    )
    positions: dict[int, list[Fraction]] = {}
    target_bins: dict[tuple[int, int], _Bin] = {}
    for col_index, bins in enumerate(_build_coarse_bins(values)):
        if bins:
            max_rank = bins[-1].before + bins[-1].size - 1
            positions[col_index] = [
                to_decimal_fraction(p) * max_rank for p in probabilities
            ]
            ranks = {
                round_fn(pos)
                for pos in positions[col_index]
                for round_fn in (math.floor, math.ceil)
            }
            target_bins |= {
                (col_index, rank): _find_bin_for_rank(bins, rank) for rank in ranks
            }

    while unresolved := {
        key: bin_ for key, bin_ in target_bins.items() if bin_.value_at(key[1]) is None
    }:
        child_bins = _refine_bins(values, sorted(set(unresolved.values())))
        target_bins |= {
            key: _find_bin_for_rank(child_bins[bin_], key[1])
            for key, bin_ in unresolved.items()
        }

    def interpolate(col_index: int, position: Fraction) -> float:
        ranks = (math.floor(position), math.ceil(position))
        low, high = (
            to_decimal_fraction(target_bins[col_index, rank].value_at(rank))
            for rank in ranks
        )
        return float(low + (high - low) * (position % 1))

    null_quantiles = [None] * len(probabilities)
    return {
        name: [interpolate(col_index, pos) for pos in positions.get(col_index, [])]
        or null_quantiles
        for col_index, name in enumerate(columns)
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact median, averaging the middle two values for an even count."""
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def grouped_quantiles(
    df: DataFrame, column: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return one row of exact, named quantiles per group, for any number and size of groups."""
    values = df.selectExpr(*by, f"double({quoted(column)}) AS _value").dropna(
        subset="_value"
    )
    counts = materialize(values.groupBy(*by, "_value").agg(F.count("*").alias("_rows")))
    ranked = with_running_totals(
        counts, {"_through": "_rows"}, "_value", by, {"_size": "_rows"}
    )

    def build_quantile_expr(name: str, probability: float) -> str:
        position = f"{probability!r}D * (_size - 1)"
        low = f"min(_value) FILTER (WHERE _through > floor({position}))"
        high = f"min(_value) FILTER (WHERE _through > ceil({position}))"
        return f"{low} + ({high} - {low}) * max({position} % 1) AS {quoted(name)}"

    return ranked.groupBy(*by).agg(
        *sql(*(build_quantile_expr(*item) for item in probabilities.items()))
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 2e-4,
) -> DataFrame:
    """Compute each group's exact count, min and max, and approximate quantiles, in one pass.

    Quantiles are doubles estimated from KLL sketches merged in two stages. The sketches are
    randomized: an estimate's rank is within ``rank_error`` with 99 percent confidence, and may
    differ by that much between runs.
    """
    sketch_size = max(
        math.ceil((_KLL_FACTOR / rank_error) ** (1 / _KLL_EXPONENT)), _KLL_SIZES[0]
    )
    if sketch_size not in _KLL_SIZES:
        raise ValueError(
            f"no sketch reaches a rank error of {rank_error}; use exact quantiles"
        )
    value = as_column(column)
    min_alias = f"min_{column}"
    max_alias = f"max_{column}"
    partial_aggs = group_by_shard(df.filter(F.isnotnull(value)), *by).agg(
        F.count("*").alias("n"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        F.kll_sketch_agg_double(value.cast("double"), sketch_size).alias("_sketch"),
    )
    merged = partial_aggs.groupBy(*by).agg(
        F.expr("nvl(sum(n), 0) AS n"),
        F.min("_low").alias(min_alias),
        F.max("_high").alias(max_alias),
        F.kll_merge_agg_double("_sketch", sketch_size).alias("_sketch"),
    )
    estimates = {
        name: F.when(
            F.col("n") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(float(p)))
        )
        for name, p in probabilities.items()
    }
    return merged.withColumns(estimates).drop("_sketch")
