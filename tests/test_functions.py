from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, parse_json

from sidewise.functions import times
from sidewise.functions.json_values import json_type
from sidewise.functions.labels import event_label, team_label
from tests.support import make_df, collect_sorted_rows, session_settings, utc


def test_parses_only_iso_timestamps_with_offset(spark):
    expected_ts = datetime(2024, 1, 13, 3)
    expected = {
        "2024-01-12T22:00:00-05:00": expected_ts,
        "2024-01-13T03:00:00Z": expected_ts,
        "2024-01-13T08:30:00+0530": expected_ts,
        "2024-01-12T22:00-05:00": expected_ts,
        "2024-01-13T03:00:00.25Z": expected_ts.replace(microsecond=250_000),
    }
    invalid_inputs = [
        "",
        "TBD",
        "2024",
        "today",
        "2024-01-13T03:00:00",
        "0000-00-00T00:00:00+00:00",
        "2024-01-13T03:00:00Z\n",
    ]
    df = make_df(
        spark, "text string", [(text,) for text in [*expected, *invalid_inputs, None]]
    )
    parsed = dict(
        collect_sorted_rows(df.select("text", times.parse_iso_timestamp(col("text"))))
    )
    assert parsed == expected | dict.fromkeys([*invalid_inputs, None])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_formats_timestamps_in_utc_regardless_of_session_time_zone(spark, zone):
    # The second timestamp falls in New York's daylight saving time gap.
    timestamps = [
        utc(2024, 1, 5, 0, 0, 59),
        utc(2024, 3, 10, 2, 30),
        utc(1969, 12, 31, 12, 4, 5, 999_999),
    ]
    formatters = (
        times.readable_text,
        times.iso_text,
        times.date_text,
        times.month_text,
        times.utc_hour,
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = make_df(spark, "n int, at timestamp", enumerate(timestamps))
        formatted = collect_sorted_rows(
            df.select("n", *(formatter(col("at")) for formatter in formatters))
        )
    assert formatted == [
        (
            0,
            "5 Jan 2024, 12:00 am",
            "2024-01-05T00:00:59",
            "01/05/2024",
            "2024-01",
            datetime(2024, 1, 5),
        ),
        (
            1,
            "10 Mar 2024, 2:30 am",
            "2024-03-10T02:30:00",
            "03/10/2024",
            "2024-03",
            datetime(2024, 3, 10, 2),
        ),
        (
            2,
            "31 Dec 1969, 12:04 pm",
            "1969-12-31T12:04:05",
            "12/31/1969",
            "1969-12",
            datetime(1969, 12, 31, 12),
        ),
    ]


def test_age_in_days_counts_calendar_days(spark):
    df = make_df(
        spark,
        "end timestamp",
        [(utc(2024, 1, 12, 23, 59),), (utc(2024, 1, 18),), (None,)],
    )
    assert collect_sorted_rows(
        df.select(times.age_in_days(col("end"), date(2024, 1, 15)))
    ) == [(-3,), (3,), (None,)]


def test_label_is_null_if_any_input_is_null(spark):
    df = make_df(
        spark,
        "start timestamp, name string, team_name string, organization string",
        [(utc(2024, 1, 5), "", "Gears", " Club"), (None, "Open", "Gears", None)],
    )
    assert collect_sorted_rows(df.select(event_label(), team_label())) == [
        ("01/05/2024 ", "Gears -  Club"),
        (None, None),
    ]


def test_json_type_classifies_values(spark):
    expected = {
        "43": "integer",
        "43.0": "integer",
        "1e3": "integer",
        "-57.5": "fraction",
        '"7"': "string",
        '"[]"': "string",
        "false": "boolean",
        "[]": "array",
        "{}": "object",
        "null": None,
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_rows(df.select("text", json_type(parse_json("text")))))
        == expected
    )
