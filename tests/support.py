"""Helpers shared by the tests."""

import math
import re
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import starmap
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidewise import schemas
from sidewise.statements import load_statement


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Fields omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_match_row(match_id, red_teams, blue_teams, scores, **overrides):
    """Build a flattened, scored match row for event 1 from each alliance's team IDs and score."""
    row = {
        "id": match_id,
        "event_id": 1,
        "division_id": 1,
        "round": 2,
        "matchnum": match_id,
        "scored": True,
    }
    for color, team_ids, score in zip(("red", "blue"), (red_teams, blue_teams), scores):
        row |= {
            f"{color}_score": score,
            **{f"{color}_{slot}_id": team_id for slot, team_id in enumerate(team_ids)},
        }
    return row | overrides


def make_matches_df(spark, matches):
    """Create a DataFrame of flattened matches from (red teams, blue teams, scores) tuples."""
    return make_df(
        spark,
        schemas.MATCHES,
        [make_match_row(match_id, *match) for match_id, match in enumerate(matches, 1)],
    )


def alliance(color, score, *team_ids):
    return {
        "color": color,
        "score": score,
        "teams": [
            {"team": {"id": team_id, "name": f"T{team_id}"}} for team_id in team_ids
        ],
    }


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps as naive UTC datetimes."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    exact_columns = [
        column
        for column in columns
        if not (pa.types.is_floating(column.type) or pa.types.is_list(column.type))
    ]
    sort_keys = exact_columns + [
        pc.round(column, 4) for column in columns if pa.types.is_floating(column.type)
    ]
    key_names = [str(index) for index in range(len(sort_keys))]
    sort_indices = pc.sort_indices(
        pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
    )
    return list(zip(*(column.take(sort_indices).to_pylist() for column in columns)))


def assert_same_rows(actual, expected, tolerance=1e-6):
    """Assert that two results have the same rows in any order. ``expected`` may also be a sorted list of tuples."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        expected if isinstance(expected, list) else collect_sorted_rows(expected)
    )

    def values_match(a, b):
        return (
            math.isclose(a, b, abs_tol=tolerance)
            if isinstance(a, float) and b is not None
            else a == b
        )

    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert all(
                starmap(values_match, zip(actual_row, expected_row, strict=True))
            ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet files in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_statement(result_df, statement_name, data_dir, tolerance=1e-6):
    expected = run_sql(data_dir, load_statement(statement_name))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected, tolerance)


def build_design_matrix(lineups):
    """Return the sorted distinct members and a dense 0/1 design matrix with one row per lineup."""
    members = sorted({member for lineup in lineups for member in lineup})
    column_index = {member: index for index, member in enumerate(members)}
    matrix = np.zeros((len(lineups), len(members)))
    for row_index, lineup in enumerate(lineups):
        matrix[row_index, [column_index[member] for member in lineup]] = 1
    return members, matrix


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df):
    """Return the input columns of each shuffle exchange. The plan must be built with AQE disabled."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def count_rows_read(spark, action):
    """Run an action and return the number of rows it reads from files."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def session_settings(spark, settings):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_responses_df(spark, responses, resource="teams"):
    """Create a DataFrame of API responses from (request ID, URL, status, body) tuples, with IDs starting at 1."""
    rows = [
        (
            response_id,
            request_id,
            resource,
            url,
            utc(2024, 1, 10, 1, 2, 3, 456_789),
            status,
            body,
        )
        for response_id, (request_id, url, status, body) in enumerate(responses, 1)
    ]
    return make_df(spark, schemas.RESPONSES, rows)


def make_requests_df(spark, urls, resource="teams", **fields):
    """Create a DataFrame with one API request per first-page URL, with IDs starting at 1."""
    rows = [
        {"request_id": request_id, "resource": resource, "url": url, **fields}
        for request_id, url in enumerate(urls, 1)
    ]
    return make_df(spark, schemas.REQUESTS, rows)
