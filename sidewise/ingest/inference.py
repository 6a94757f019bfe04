"""Load pages with schema inference, to handle upstream schema drift.

Each record is flattened to an array of cells (path-value pairs). Type counts over all cells give each
path a column of its most common type, and the arrays are then pivoted into those columns. No value
is lost, and a stored column never changes its type or its path:

- A value incompatible with its column's type is stored as text in the fallback column ``<name>__text``.
- Paths whose column names collide, like ``Name`` and ``name``, get ``<name>__2`` and so on.
- Paths beyond the column limit are stored as text in a single overflow map, ``surplus__fields``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    replace,
    reverse,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from sidewise.functions.json_values import variant_to_map, json_type
from sidewise.functions.times import parse_iso_timestamp
from sidewise.ingest.batches import PAGE_PROVENANCE_COLUMNS, page_provenance
from sidewise.ingest.pages import (
    quarantine_rejects,
    allow_duplicate_json_keys,
    explode_responses,
)
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.scratch import materialize
from sidewise.operators.skew import spread
from sidewise.sources.store import Store, Table

OVERFLOW_COLUMN = "surplus__fields"

# Maps each column type to the cell types it can hold.
_COMPATIBLE_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "timestamp": {"timestamp"},
    "string": {"boolean", "bigint", "double", "timestamp", "string"},
}
# Paths are JSON pointers, except for alliance fields, whose paths start with this prefix and the colour.
_ALLIANCE_PATH_PREFIX = "@"
_OBJECT_ARRAY_SCHEMA = "array<map<string, variant>>"


def load_inferred(
    store: Store,
    resource: str,
    responses: DataFrame,
    max_columns: int = 1_000,
    max_depth: int = 3,
) -> None:
    """Upsert the latest version of each record from the resource's valid pages, adding columns as needed.

    Besides ``id``, up to ``max_columns`` paths get a column, the most frequent first. Objects nested
    deeper than ``max_depth``, and arrays other than the alliances, are stored as JSON strings. Invalid
    responses and records without an id are quarantined.
    """
    has_id = col("record_id").isNotNull()
    # Reverse the cells so that looking up a duplicate path finds its last occurrence.
    cells = reverse(
        transform(_flatten_to_cells(col("record"), max_depth), _infer_cell_type)
    )
    payload_columns = {
        "cells": when(has_id, cells),
        "record": when(~has_id, to_json("record")),
    }
    with allow_duplicate_json_keys(responses):
        exploded = explode_responses(
            spread(responses.filter(col("resource") == resource))
        ).withColumns(payload_columns)
        exploded = materialize(exploded.withColumn("paths", col("cells.key")))
    records = exploded.filter(has_id).select(
        col("record_id").alias("id"), *page_provenance(), "cells", "paths"
    )
    run_concurrently(
        store.spark,
        lambda: _upsert_records(store.table(resource), records, max_columns),
        lambda: quarantine_rejects(exploded, store, prefix=f"{resource}_"),
    )


def _upsert_records(table: Table, records: DataFrame, max_columns: int) -> None:
    """Pivot cells into columns and upsert the rows, persisting the path-to-column mapping in the table's notes."""
    stored_df = table.read()
    stored_types = {} if stored_df is None else dict(stored_df.dtypes)
    column_names = dict(table.state().notes.get("column_names", {}))
    type_counts = _count_types_by_path(records, column_names, max_columns)
    for path in type_counts:
        if path not in column_names and len(column_names) < max_columns:
            column_names[path] = _unique_column_name(
                path, {"id", *column_names.values()}
            )

    mapped_paths = sorted(
        type_counts.keys() & column_names.keys(), key=column_names.get
    )
    columns = [
        column
        for path in mapped_paths
        for column in _build_path_columns(
            path, column_names[path], type_counts[path], stored_types
        )
    ]
    if len(mapped_paths) < len(type_counts):
        columns.append(
            _build_overflow_map(["/id", *mapped_paths]).alias(OVERFLOW_COLUMN)
        )
    table.prepare_newest(
        records.select("id", *PAGE_PROVENANCE_COLUMNS, *columns),
        ["id"],
        PAGE_PROVENANCE_COLUMNS,
    ).commit(column_names=column_names)


def _build_path_columns(
    path: str, name: str, type_counts: Counter, stored_types: Mapping[str, str]
) -> list[Column]:
    """Build a path's typed column, plus a text fallback column if any values have an incompatible type."""
    dominant_type = type_counts.most_common(1)[0][0]
    column_type = stored_types.get(
        name,
        (
            "double"
            if dominant_type == "bigint" and type_counts["double"]
            else dominant_type
        ),
    )
    cell = get("cells", (array_position("paths", path) - 1).cast("int"))
    if _COMPATIBLE_TYPES[column_type] >= set(type_counts):
        return [cell["text"].try_cast(column_type).alias(name)]
    is_compatible = cell["type"].isin(*_COMPATIBLE_TYPES[column_type])
    value = when(is_compatible, cell["text"]).try_cast(column_type)
    fallback = when(~is_compatible, cell["text"])
    return [value.alias(name), fallback.alias(f"{name}__text")]


def _build_overflow_map(mapped_paths: list[str]) -> Column:
    def is_overflow(cell: Column, index: Column) -> Column:
        is_last = array_position("paths", cell["key"]) == index + 1
        return ~cell["key"].isin(mapped_paths) & cell["type"].isNotNull() & is_last

    return map_from_entries(
        transform(F.filter("cells", is_overflow), lambda cell: cell.dropFields("type"))
    )


def _make_cell(path: Column, value: Column) -> Column:
    return struct(path.alias("key"), value.alias("value"))


def _step(path: Column, key: Column) -> Column:
    return concat(
        path, lit("/"), replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
    )


def _object_to_cells(path: Column, fields: Column) -> Column:
    return transform(
        map_entries(fields),
        lambda entry: _make_cell(_step(path, entry["key"]), entry["value"]),
    )


def _flatten_to_cells(record: Column, max_depth: int) -> Column:
    """Flatten a record to cells keyed by path, like ``/event/id``, or by colour and slot, like ``@/red/0/id``."""

    def alliance_to_cells(alliance: Column) -> Column:
        color = coalesce(alliance["color"].try_cast("string"), lit("uncolored"))
        prefix = _step(lit(_ALLIANCE_PATH_PREFIX), color)
        teams = try_variant_get(alliance["teams"], "$", _OBJECT_ARRAY_SCHEMA)

        def slot_to_cells(entry: Column, slot: Column) -> Column:
            extra_cells = _object_to_cells(
                concat(prefix, lit("/seat/"), slot),
                map_filter(entry, lambda key, _: key != "team"),
            )
            return array_prepend(
                extra_cells, _make_cell(concat(prefix, lit("/"), slot), entry["team"])
            )

        alliance_fields = map_filter(
            alliance,
            lambda key, _: (key != "color") & ((key != "teams") | teams.isNull()),
        )
        return concat(
            _object_to_cells(prefix, alliance_fields),
            coalesce(_concat_arrays(transform(teams, slot_to_cells)), array()),
        )

    def expand_alliances(cell: Column) -> Column:
        alliances = when(
            cell["key"] == "/alliances",
            try_variant_get(cell["value"], "$", _OBJECT_ARRAY_SCHEMA),
        )
        return coalesce(
            _concat_arrays(transform(alliances, alliance_to_cells)), array(cell)
        )

    def expand_object(cell: Column) -> Column:
        return coalesce(
            _object_to_cells(cell["key"], variant_to_map(cell["value"])), array(cell)
        )

    cells = _object_to_cells(lit(""), variant_to_map(record))
    for expand in (expand_alliances, *[expand_object] * (max_depth - 1)):
        cells = flatten(transform(cells, expand))
    return cells


def _concat_arrays(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _infer_cell_type(cell: Column) -> Column:
    """Return a cell as a struct of ``key``, ``text`` and ``type``; the last two are null for a null value."""
    text = cell["value"].cast("string")

    def to_spark_type(value_type: Column) -> Column:
        return (
            when(value_type == "boolean", "boolean")
            .when(
                (value_type == "integer") & text.try_cast("bigint").isNotNull(),
                "bigint",
            )
            .when(value_type.isin("integer", "fraction"), "double")
            .when(parse_iso_timestamp(text).isNotNull(), "timestamp")
            .when(value_type.isNotNull(), "string")
        )

    # The single-element array makes Spark evaluate the JSON type once rather than in each branch.
    cell_type = transform(array(json_type(cell["value"])), to_spark_type)[0]
    return struct(cell["key"].alias("key"), text.alias("text"), cell_type.alias("type"))


def _count_types_by_path(
    records: DataFrame, known_paths: Collection[str], max_columns: int
) -> dict[str, Counter]:
    """Count cells by path and type, ordering known paths first and then by frequency.

    Returns up to one path more than the column limit, so callers can detect overflow. The id and
    paths that are always null are excluded.
    """
    cells = records.select(inline("cells")).filter(
        col("type").isNotNull() & (col("key") != "/id")
    )
    type_counts = array_sort(collect_list(struct("type", "count"))).alias("types")
    by_path = (
        cells.groupBy("key", "type")
        .count()
        .groupBy("key")
        .agg(type_counts, F.sum("count").alias("cells"))
    )
    ranked = by_path.orderBy(~col("key").isin(list(known_paths)), desc("cells"), "key")
    return {
        row.key: Counter(dict(row.types))
        for row in ranked.take(max(max_columns, len(known_paths)) + 1)
    }


def _unique_column_name(path: str, used_names: Collection[str]) -> str:
    """Return an unused column name for a path that is valid in any storage format.

    The base name never has a double or leading underscore, so it cannot collide with fallback or provenance columns.
    """
    sanitized = re.sub(
        r"(~[01]|[\W_])+",
        "_",
        path.removeprefix(_ALLIANCE_PATH_PREFIX).removeprefix("/").lower(),
    )
    base_name = re.sub(r"^(?=_|$)", "field", sanitized)
    return next(
        name
        for name in chain(
            [base_name], (f"{base_name}__{suffix}" for suffix in count(2))
        )
        if name not in used_names
    )
