"""Tests for schema evolution when incoming batches change column types or structure."""

import pytest
from pyspark.sql.functions import col, lit

from sidewise.operators.fields import WIDER_TYPES
from tests.support import make_df, collect_sorted_rows

DISTANT_ID = 5_000
WRITE_OPERATIONS = {
    "merge": lambda table, batch_df: table.merge(batch_df),
    "merge of the newest": lambda table, batch_df: table.prepare_newest(
        batch_df, ["id"], ["id"]
    ).commit(),
    "append": lambda table, batch_df: table.append_new(batch_df, ["id"]),
}


def test_type_widening_keeps_old_files_readable_and_still_accepts_narrow_batches(
    spark, store
):
    table = store.table("numbers")
    type_pairs = [
        (old_type, new_type)
        for old_type, wider_types in WIDER_TYPES.items()
        for new_type in wider_types
    ]

    def make_batch(row_id, type_index):
        numeric_columns = (
            lit(-128).cast(pair[type_index]).alias("_to_".join(pair))
            for pair in type_pairs
        )
        return spark.range(row_id, row_id + 1).select(
            "id", (col("id") * DISTANT_ID).alias("event_id"), *numeric_columns
        )

    for row_id, type_index in enumerate([0, 1, 0]):
        assert len(table.merge(make_batch(row_id, type_index)).buckets) == 1
    numbers_df = table.read().drop("id", "event_id")
    assert [dtype for _, dtype in numbers_df.dtypes] == [
        new_type for _, new_type in type_pairs
    ]
    filtered_df = numbers_df.filter(
        " AND ".join(f"{name} = -128" for name in numbers_df.columns)
    )
    assert collect_sorted_rows(filtered_df) == [(-128,) * len(type_pairs)] * 3


@pytest.mark.parametrize("write", WRITE_OPERATIONS)
def test_write_widens_key_type_and_adds_nested_fields(spark, store, write):
    table = store.table("matches")
    old_schema = "id int, event_id int, place struct<city string>, seats array<struct<team int, bye boolean>>"
    new_schema = "ID long, event_id int, place struct<lat double, City string>, seats array<struct<team long, name string>>"
    table.merge(
        make_df(
            spark,
            old_schema,
            [(1, 1, ("Ulm",), [(3, True)]), (2, DISTANT_ID, None, [None])],
        )
    )
    WRITE_OPERATIONS[write](
        table,
        make_df(
            spark, new_schema, [(2**40, DISTANT_ID, (0.5, "Bern"), [(2**41, "A")])]
        ),
    )

    assert table.state().homes[0] == 1 and table.read().columns == [
        "id",
        "event_id",
        "place",
        "seats",
    ]
    assert table.read().orderBy("id").collect() == [
        (1, 1, ("Ulm", None), [(3, True, None)]),
        (2, DISTANT_ID, None, [None]),
        (2**40, DISTANT_ID, ("Bern", 0.5), [(2**41, None, "A")]),
    ]
    assert collect_sorted_rows(table.read().select("id", "place.lat")) == [
        (1, None),
        (2, None),
        (2**40, 0.5),
    ]


def test_null_type_column_uses_stored_type_or_is_omitted_until_typed(spark, store):
    table = store.table("teams")
    table.merge(spark.sql("SELECT 1 AS id, 'Ulm' AS city, NULL AS robot"))
    assert table.read().columns == ["id", "city"]
    table.merge(spark.sql("SELECT 2 AS id, NULL AS city, 'Rex' AS robot"))
    assert collect_sorted_rows(table.read()) == [(1, "Ulm", None), (2, None, "Rex")]


def test_lossy_type_change_raises_error_with_field_name(spark, store):
    table = store.table("teams")
    table.merge(make_df(spark, "id long, place struct<code long>", [(1, (2**53 + 1,))]))
    with pytest.raises(
        TypeError, match="place.code is bigint, but the batch brings double"
    ):
        table.merge(make_df(spark, "id long, place struct<code double>", [(2, (0.5,))]))
    assert table.read().collect() == [(1, (2**53 + 1,))]
