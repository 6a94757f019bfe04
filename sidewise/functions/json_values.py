"""Inspect and cast JSON values of unknown schema stored as Spark variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    schema_of_variant,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map. Returns null for any other value."""
    return try_variant_get(value, "$", "map<string, variant>")


def variant_to_long(value: Column) -> Column:
    """Convert a JSON integer to a long. Returns null for any other value, including ``true`` and ``"5"``."""
    return to_json(value).try_cast("long")


def strict_cast(col_name: str, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, setting numeric and boolean fields to null on a type mismatch.

    A plain cast would silently coerce ``2.9`` to 2, ``true`` to 1 and ``7`` to true. String fields accept
    any value as written, which is lossless.
    """
    # Wrap in a single-element array so that Spark decodes the variant once rather than once per field.
    decoded_sql = f"try_variant_get(`{col_name}`, '$', '{_to_variant_schema(data_type).simpleString()}')"
    return F.expr(
        f"transform(array({decoded_sql}), opened -> {_strict_cast_sql('opened', data_type)})[0]"
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return data_type if isinstance(data_type, StringType) else VariantType()


def _strict_cast_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_strict_cast_sql(f'{expr}.`{field.name}`', field.dataType)}"
            for field in data_type
        )
        return f"if({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, element -> {_strict_cast_sql('element', data_type.elementType)})"
    if isinstance(data_type, BooleanType):
        return f"try_element_at(map('true', true, 'false', false), to_json({expr}))"
    return (
        expr
        if isinstance(data_type, StringType)
        else f"try_cast(to_json({expr}) AS {data_type.simpleString()})"
    )


def json_type(value: Column) -> Column:
    """Return 'array', 'boolean', 'fraction', 'integer' (any whole number), 'object' or 'string'; null for null."""
    spark_to_json_type = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'BIGINT', 'integer')"
    )
    numeric_type = when(value.try_cast("double") % 1 == 0, "integer").otherwise(
        "fraction"
    )
    return (
        when(value.isNull() | is_variant_null(value), None)
        .when(try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
        .when(variant_to_map(value).isNotNull(), "object")
        .otherwise(
            coalesce(
                try_element_at(spark_to_json_type, schema_of_variant(value)),
                numeric_type,
            )
        )
    )
