import json
from itertools import count

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from sidewise import files
from sidewise.reports.exports import (
    ForeignFilesError,
    export,
    export_formatted_tables,
    export_json,
    export_tables,
    read_export_row_counts,
)
from tests.support import make_df, collect_sorted_rows


class SimulatedCrash(BaseException):
    """Aborts a job without letting it clean up."""


def tables(spark, num_rows):
    return {name: spark.range(0, num_rows, 1, 4) for name in ("events", "matches")}


def count_exported_rows(export_dir):
    return {
        table_dir.name: ds.dataset(table_dir).count_rows()
        for table_dir in export_dir.glob("[a-z]*")
    }


def test_json_export_writes_nulls_and_replaces_previous_export(spark, tmp_path):
    schema = "id long, place struct<code string, city string>"
    export_dir = tmp_path / "teams"
    export_dir.mkdir()
    export_json(make_df(spark, schema, [(9, None)]), str(export_dir))
    records = [
        {"id": 1, "place": {"code": "007", "city": None}},
        {"id": 2, "place": None},
    ]
    export_json(make_df(spark, schema, records), f"{export_dir}/")
    assert [
        json.loads(line)
        for file in sorted(export_dir.glob("*.json"))
        for line in file.open()
    ] == records
    for recursive in (False, True):
        assert collect_sorted_rows(
            spark.read.json(str(export_dir), recursiveFileLookup=recursive).select("id")
        ) == [(1,), (2,)]


def test_export_archives_previous_output_and_preserves_unrelated_files(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_formatted_tables({"events": spark.range(9, 10, 1, 1)}, str(export_dir))
    assert export_formatted_tables({"events": spark.range(2)}, str(export_dir)) == {
        "events": 2
    }
    assert len(list(tmp_path.glob("_replaced/export-*/events/*.parquet"))) == 1
    (export_dir / "notes.txt").write_text("mine")
    with pytest.raises(ForeignFilesError, match="notes.txt"):
        export_formatted_tables({"events": spark.range(1)}, str(export_dir))
    assert (export_dir / "notes.txt").read_text() == "mine"
    assert collect_sorted_rows(spark.read.parquet(str(export_dir / "events"))) == [
        ("0",),
        ("1",),
    ]


def test_export_refuses_to_overwrite_externally_written_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    with pytest.raises(ForeignFilesError):
        export(spark.range(1), str(tmp_path / "table"))


def test_crash_at_any_step_never_exposes_partial_export(spark, tmp_path, monkeypatch):
    export_dir = tmp_path / "export"
    visible_counts = []
    for crash_step in range(4):
        previous_counts, step_counter = (
            export_tables(tables(spark, 100), str(export_dir)),
            count(),
        )

        def inject_crash(operation):
            def wrapper(*args):
                if next(step_counter) == crash_step:
                    raise SimulatedCrash
                operation(*args)

            return wrapper

        with monkeypatch.context() as patch:
            for name in ("write_text", "move"):
                patch.setattr(files, name, inject_crash(getattr(files, name)))
            try:
                export_tables(tables(spark, 400), str(export_dir))
            except SimulatedCrash:
                assert crash_step < 3
        visible_counts.append(count_exported_rows(export_dir))
        assert read_export_row_counts(spark, str(export_dir)) == visible_counts[-1]
    assert visible_counts == [
        previous_counts,
        previous_counts,
        {},
        {"events": 400, "matches": 400},
    ]


def test_failure_keeps_previous_export_and_removes_staged_files(
    spark, tmp_path, monkeypatch
):
    def failing_publish(*_):
        raise OSError("no space left")

    export_dir = tmp_path / "export"
    previous_counts = export_tables(tables(spark, 100), str(export_dir))
    failing_df = spark.range(8).withColumn(
        "value", when(col("id") == 7, raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(PySparkException, match="disk full"):
        export_tables(tables(spark, 400) | {"matches": failing_df}, str(export_dir))
    monkeypatch.setattr(files.TempDirectory, "publish", failing_publish)
    with pytest.raises(OSError, match="no space left"):
        export_tables(tables(spark, 400), str(export_dir))
    assert count_exported_rows(export_dir) == previous_counts and not list(
        tmp_path.glob("_drafts/*/events")
    )
