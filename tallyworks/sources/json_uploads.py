"""Parse uploaded JSON files, each of which must contain a single array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tallyworks.sources.landing import file_extension, with_decoded_text

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Variant types accepted for each declared type, as named by ``schema_of_variant``.
_ACCEPTED_VARIANT_TYPES = {
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


def with_json_objects(decoded_df: DataFrame) -> DataFrame:
    """Add ``objects`` to decoded files: the parsed JSON array, with each element as a map.

    The column is null unless the extension is ``json`` and the whole text is one array of objects.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the text
    # in two hash-based sentinels that it can't forge and check that both are parsed in position.
    sentinel = F.format_string('[{"seal": "%d"}]', F.xxhash64("text"))
    envelope = F.concat(
        F.lit('{"parts": ['), F.concat_ws(",", sentinel, "text", sentinel), F.lit("]}")
    )
    parsed_envelope = F.from_json(
        F.when(file_extension() == "json", envelope),
        "parts array<array<map<string, string>>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    objects_expr = """
        CASE WHEN opened.broken IS NULL AND size(opened.parts) = 3
              AND get(get(opened.parts, 0), 0).seal = string(xxhash64(text))
              AND get(get(opened.parts, 2), 0).seal = string(xxhash64(text))
              AND forall(get(opened.parts, 1), element -> element IS NOT NULL)
             THEN get(opened.parts, 1) END AS objects
    """
    return decoded_df.withColumn("opened", parsed_envelope).selectExpr(
        "* EXCEPT (opened)", objects_expr
    )


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse a landing table's ``.json`` files and add a ``rejection`` reason (null if valid)."""
    return with_json_objects(
        with_decoded_text(files.filter(file_extension() == "json"))
    ).selectExpr(
        "*",
        """CASE WHEN text = '' THEN 'empty'
                WHEN encoding != 'utf-8' THEN 'not_utf8'
                WHEN objects IS NULL THEN 'not_an_array_of_objects' END AS rejection""",
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return VariantType()
    return StructType(
        [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
    )


def _cast_variant(value: Column, target_type: DataType) -> Column:
    if isinstance(target_type, StructType):
        return F.struct(
            *(
                _cast_variant(value[f.name], f.dataType).alias(f.name)
                for f in target_type
            )
        )
    type_name = target_type.simpleString()
    if type_name not in _ACCEPTED_VARIANT_TYPES:
        raise ValueError(
            f"a field must be a struct or one of {list(_ACCEPTED_VARIANT_TYPES)}, not {type_name}"
        )
    is_valid = F.rlike(
        F.schema_of_variant(value), F.lit(f"^({_ACCEPTED_VARIANT_TYPES[type_name]})")
    )
    cast_value = F.try_variant_get(value, "$", type_name)
    if type_name == "double":
        is_valid &= F.abs(cast_value) < float("inf")
    return F.when(is_valid, cast_value)


def read_json_uploads(files: DataFrame, schema: str) -> DataFrame:
    """Read each array element as a record with a declared, possibly nested, schema.

    Values with a mismatched JSON type become null instead of being coerced; the rest of the record
    is kept. Returns ``file_name, record_no, rejection`` and the declared fields. A file that
    yields no records produces one row with a null ``record_no`` and its ``rejection``.
    """
    record_schema = StructType.fromDDL(schema)
    elements = F.from_json(
        F.expr("if(rejection IS NULL, text, NULL)"),
        ArrayType(_with_variant_leaves(record_schema)),
        _STRICT_JSON_OPTIONS,
    )
    return (
        parse_json_files(files)
        .select(
            "file_name", "rejection", F.posexplode_outer(elements).alias("i", "element")
        )
        .withColumn("record", _cast_variant(F.col("element"), record_schema))
        .selectExpr("file_name", "bigint(i + 1) AS record_no", "rejection", "record.*")
    )
