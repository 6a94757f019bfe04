"""Schema alignment and evolution for batches with differing schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType

# Lossless upcasts for each type. Spark can read Parquet files written with the narrow type as any of these.
WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's top-level columns, leaving existing ones unchanged and adding missing ones as typed nulls."""
    if df.columns == schema.names:
        return df
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return df.withColumns(missing_columns).select(*schema.names)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def union_with_label(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_batches``, but prepend a column named by ``label_col`` that identifies each row's batch."""
    return union_batches(
        df.select(lit(name).alias(label_col), "*") for name, df in batches.items()
    )


def widen(
    schema: StructType, incoming_schema: StructType, path_prefix: str = ""
) -> StructType:
    """Merge two schemas losslessly, such that files written with ``schema`` remain readable.

    Field names match case-insensitively. New fields are appended, including within structs and arrays,
    but ``NullType`` fields are skipped until they have a concrete type. Numeric fields take the wider of
    the two types. Any other type change raises ``TypeError``.
    """
    fields = {field.name.lower(): field for field in schema}
    for field in incoming_schema:
        if not isinstance(field.dataType, NullType):
            existing = fields.setdefault(field.name.lower(), field)
            data_type = _resolve_wider_type(
                existing.dataType, field.dataType, path_prefix + existing.name
            )
            fields[field.name.lower()] = StructField(
                existing.name, data_type, metadata=existing.metadata
            )
    return StructType(list(fields.values()))


def upcast_columns(df: DataFrame, widened_schema: StructType) -> DataFrame:
    """Convert the columns of ``df`` to the names and types in the schema returned by ``widen``."""
    column_names = {name.lower() for name in df.columns}
    target_schema = StructType(
        [field for field in widened_schema if field.name.lower() in column_names]
    )
    schema_matches = dict(df.dtypes) == {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    return df if schema_matches else df.to(target_schema.toNullable())


def _resolve_wider_type(
    existing: DataType, incoming: DataType, field_path: str
) -> DataType:
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        return widen(existing, incoming, f"{field_path}.")
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            _resolve_wider_type(existing.elementType, incoming.elementType, field_path)
        )
    old_type = existing.simpleString()
    new_type = incoming.simpleString()
    if (
        old_type == new_type
        or old_type in WIDER_TYPES.get(new_type, ())
        or isinstance(incoming, NullType)
    ):
        return existing
    if new_type in WIDER_TYPES.get(old_type, ()):
        return incoming
    raise TypeError(
        f"Column {field_path} is {old_type}, but the batch brings {new_type}"
    )
