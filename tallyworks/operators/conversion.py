"""Convert column types and conform DataFrames to a target schema."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import parsing
from tallyworks.functions.columns import as_column, numeric_columns, sql, text_columns
from tallyworks.functions.dates import moment
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.profiling import aggregate_per_column
from tallyworks.sources import roles
from tallyworks.sources.tables import create_literal_table

Converter = Callable[[Column], Column]

TIMESTAMP_FORMAT = "yyyy-M-d H:m:s"


def _conversion_failed(name: str, convert: Converter) -> Column:
    return F.isnotnull(as_column(name)) & F.isnull(convert(as_column(name)))


def convert_columns(
    df: DataFrame,
    converters: Mapping[str, Converter],
    strict: Collection[str] = (),
    lost: str | None = None,
) -> DataFrame:
    """Apply each converter to its column, skipping missing columns. Invalid values become null.

    In ``strict`` columns, an invalid value fails the job instead. ``lost`` names an optional output
    column that counts the failed conversions in each row.
    """
    applicable = {
        name: convert for name, convert in converters.items() if name in df.columns
    }
    converted_cols = {
        name: convert(as_column(name)) for name, convert in applicable.items()
    }
    for name in applicable.keys() & strict:
        message = F.concat(
            F.lit(f"cannot convert {name}: "), as_column(name).cast("string")
        )
        error_expr = F.when(F.isnotnull(as_column(name)), F.raise_error(message))
        converted_cols[name] = F.coalesce(converted_cols[name], error_expr)
    if lost:
        failure_flags = (
            _conversion_failed(name, convert).cast("int")
            for name, convert in applicable.items()
        )
        converted_cols[lost] = reduce(add, failure_flags, F.lit(0))
    return df.withColumns(converted_cols)


def _is_not_zero(value: Column) -> Column:
    return F.nanvl(value, F.lit(None)) != 0


def make_converter(
    source_type: str, target_type: str, timestamp_format: str = TIMESTAMP_FORMAT
) -> Converter:
    """Build a converter that returns null unless the entire value is valid for the target type."""
    string_parsers = {
        "boolean": parsing.parse_boolean,
        "date": parsing.parse_date,
        "double": parsing.parse_number,
        "timestamp_ntz": partial(
            parsing.parse_exact_timestamp, pattern=timestamp_format
        ),
    }
    if source_type == "string" and target_type in string_parsers:
        return string_parsers[target_type]
    if target_type == "boolean" and source_type != target_type:
        return _is_not_zero
    return lambda value: value.try_cast(target_type)


def _build_converters(
    df: DataFrame, types: Mapping[str, str], timestamp_format: str
) -> dict[str, Converter]:
    source_types = ((name, dtype) for name, dtype in df.dtypes if name in types)
    return {
        name: make_converter(dtype, types[name], timestamp_format)
        for name, dtype in source_types
    }


def cast_columns(
    df: DataFrame, types: Mapping[str, str], timestamp_format: str = TIMESTAMP_FORMAT
) -> DataFrame:
    """Cast columns to the given types, skipping missing columns and failing on invalid values."""
    return convert_columns(
        df, _build_converters(df, types, timestamp_format), strict=types
    )


def audit_type_conversions(
    df: DataFrame, types: Mapping[str, str], timestamp_format: str = TIMESTAMP_FORMAT
) -> DataFrame:
    """Dry-run ``cast_columns`` in a single pass and report the result for each requested column.

    ``status`` is ``success``, ``failed``, or ``skipped`` for a missing column. Counts exclude
    null inputs, and ``offending_value`` is the smallest value that fails to convert.
    """
    converters = _build_converters(df, types, timestamp_format)
    source_types = dict(df.dtypes)

    def build_audit_struct(name: str) -> Column:
        # Adding 0 normalizes -0.0 to 0.0, so both cast to the same string.
        result = converters[name](as_column(name))
        result = result + 0 if types[name] == "double" else result
        return F.struct(
            F.lit(name), result.cast("string"), as_column(name).cast("string")
        )

    audit_structs = F.array(*map(build_audit_struct, converters)).cast(
        "array<struct<a: string, b: string, c: string>>"
    )
    counts_df = (
        df.select(F.inline(audit_structs))
        .toDF("column_name", "result", "value")
        .groupBy("column_name", "result")
        .agg(
            *sql(
                "count(value) AS cells",
                "min(if(result IS NULL, value, NULL)) AS offending",
            )
        )
        .groupBy("column_name")
        .agg(
            *sql(
                "sum(if(result IS NULL, 0, cells)) AS converted",
                "sum(if(result IS NULL, cells, 0)) AS failed",
                "count(result) AS distinct_values",
                "min(offending) AS offending_value",
            )
        )
    )
    types_df = create_literal_table(
        df.sparkSession,
        ((name, dtype, source_types.get(name)) for name, dtype in types.items()),
        "column_name string, target_type string, type_before string",
    )
    status = "if(type_before IS NULL, 'skipped', if(failed > 0, 'failed', 'success')) AS status"
    return (
        types_df.join(counts_df, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name", "target_type", status, *counts_df.columns[1:], "type_before"
        )
        .withColumn(
            "type_after", F.expr("if(status = 'success', target_type, type_before)")
        )
    )


def parse_timestamps(
    df: DataFrame,
    columns: Sequence[str],
    patterns: Sequence[str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Parse strings as naive timestamps, using Spark datetime ``patterns`` or common formats."""
    pattern_parser = partial(parsing.parse_timestamp, patterns=patterns)
    parser = pattern_parser if patterns else parsing.parse_any_timestamp
    return convert_columns(
        df, dict.fromkeys(columns, parser), strict=columns if strict else ()
    )


def parse_booleans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to boolean, parsing yes/no strings and treating nonzero numbers as true."""
    numeric_cols = numeric_columns(df)
    return convert_columns(
        df,
        {
            name: _is_not_zero if name in numeric_cols else parsing.parse_boolean
            for name in columns
        },
    )


def conversion_audit(df: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Report each column's type before and after ``convert_columns``, and its failure count."""
    source_types = dict(df.dtypes)
    target_types = dict(convert_columns(df, converters).dtypes)
    failure_flags = {
        name: _conversion_failed(name, convert) for name, convert in converters.items()
    }
    return aggregate_per_column(
        df,
        df.columns,
        type_before=lambda name: F.lit(source_types[name]),
        type_after=lambda name: F.lit(target_types[name]),
        changed=lambda name: F.lit(source_types[name] != target_types[name]),
        values_lost=lambda name: F.count_if(failure_flags.get(name, F.lit(False))),
    )


def conform_columns(
    df: DataFrame,
    schema: Mapping[str, str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select, cast and order columns to match ``schema`` exactly.

    Missing columns are filled from ``defaults``, or with null. Existing nulls are preserved.
    """
    source_cols = {**(defaults or {}), **{name: as_column(name) for name in df.columns}}
    columns = (
        source_cols.get(name, F.lit(None)).cast(dtype) for name, dtype in schema.items()
    )
    return df.select(*columns).toDF(*schema)


def _resolve_source_column(
    df: DataFrame, role: roles.ColumnRole, fallbacks: Sequence[str] = ()
) -> Column | None:
    exact_matches = [name for name in role.names if name in df.columns]
    partial_matches = [
        name
        for name in df.columns
        if any(part in name.lower() for part in role.fragments)
    ]
    candidates = [*exact_matches, *partial_matches, *fallbacks]
    return as_column(candidates[0]).cast("string") if candidates else None


def standardize_schema(
    df: DataFrame, loaded_at: datetime, order_by: Sequence[str]
) -> DataFrame:
    """Map an arbitrary schema to ``date, revenue, segment, customer_id``; see ``roles``.

    Unparseable timestamps default to ``loaded_at`` and unparseable revenue to 0. If there is no
    customer column, sequential IDs are generated in ``order_by`` order.
    """
    null_string = F.lit(None).cast("string")
    timestamp = _resolve_source_column(df, roles.DATE)
    revenue = _resolve_source_column(df, roles.REVENUE, numeric_columns(df))
    segment = _resolve_source_column(df, roles.SEGMENT, text_columns(df))
    customer_id = _resolve_source_column(df, roles.CUSTOMER)
    if customer_id is None:
        df = with_row_number(df, order_by, "_position")
        customer_id = F.format_string(roles.GENERATED_ID_FORMAT, "_position")
    timestamp, revenue = (
        null_string if source is None else source for source in (timestamp, revenue)
    )
    return df.select(
        F.coalesce(
            parsing.parse_any_timestamp(timestamp),
            F.when(
                F.isnotnull(parsing.parse_leading_date(timestamp)),
                timestamp.try_cast("timestamp_ntz"),
            ),
            moment(loaded_at),
        ),
        F.coalesce(parsing.parse_number(revenue), F.lit(0.0)),
        F.lit(roles.DEFAULT_SEGMENT) if segment is None else segment,
        customer_id,
    ).toDF("date", "revenue", "segment", "customer_id")
