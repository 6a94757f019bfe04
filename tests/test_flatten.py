import pytest

from sidewise import schemas
from sidewise.ingest.flatten import FLATTENERS, flat_matches
from sidewise.operators.fields import conform_to_schema
from tests.support import alliance, get_executed_plan, make_df, collect_sorted_rows

RED_COLUMNS = ["red_score", "red_0_id", "red_1_id"]


def flat(spark, alliances, **options):
    return flat_matches(
        make_df(spark, schemas.MATCH_RECORD, [{"id": 1, "alliances": alliances}]),
        **options
    )


@pytest.mark.parametrize(
    "alliances, expected",
    [
        ([alliance("blue", 7, 3, 4), alliance("red", 5, 1, 2)], (5, 1, 2)),
        ([alliance("red", 5, 1)], (5, 1, None)),
        ([alliance("red", 5, 1, 2, 3)], (5, 1, 2)),
        ([alliance("red", 5, None, 2)], (5, None, 2)),
        ([alliance("red", 5, 1, 2), alliance("red", None, 8)], (None, 8, 2)),
        ([alliance("Red", 5, 1, 2), None], (None, None, None)),
        ([], (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_flattens_red_alliance_columns(spark, alliances, expected):
    assert collect_sorted_rows(flat(spark, alliances).select(RED_COLUMNS)) == [expected]


def test_colors_and_slots_are_configurable(spark):
    result_df = flat(spark, [alliance("green", 5, 1, 2, 3)], colors=["green"], slots=3)
    assert collect_sorted_rows(result_df.drop(*schemas.MATCH_HEADER.names)) == [
        (5, 1, "T1", 2, "T2", 3, "T3")
    ]


@pytest.mark.parametrize("resource", schemas.TABLES)
def test_empty_record_flattens_to_null_row_with_table_schema_without_shuffle(
    spark, resource
):
    result_df = FLATTENERS[resource](make_df(spark, schemas.RECORDS[resource], [{}]))
    assert result_df.schema.simpleString() == schemas.TABLES[resource].simpleString()
    assert collect_sorted_rows(result_df) == [(None,) * len(result_df.columns)]
    assert "Exchange" not in get_executed_plan(result_df)


def test_conform_to_schema_adds_missing_columns_drops_extras_and_is_idempotent(spark):
    target_schema = schemas.struct(b=schemas.TEXT, c=schemas.LONG)
    conformed_df = conform_to_schema(
        make_df(spark, "a int, b string", [(1, "x")]), target_schema
    )
    assert conformed_df.dtypes == [("b", "string"), ("c", "bigint")]
    assert (
        collect_sorted_rows(conform_to_schema(conformed_df, target_schema))
        == collect_sorted_rows(conformed_df)
        == [("x", None)]
    )
