"""Test that streaming output is unaffected by input batching, ordering, interruptions and replays."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    LANDED_AT,
    assert_rows_equal,
    append_source_file,
    land_in_folder,
    land_packed,
    run_duckdb_query,
)
from wharfline import Source
from wharfline.plans.fleet.streams import stream_fleet_silver_geotag
from wharfline.plans.ingestion.jobs import (
    stream_api_registrations,
    stream_emp_add_columns,
    stream_emp_ingest,
    stream_emp_rescue,
    stream_feed_ingest,
    stream_file_ledger,
)
from wharfline.plans.registry import all_jobs, sql_definition
from wharfline.sources.landing import open_feed
from wharfline.sources.schemas import SchemaStore
from wharfline.sources.tables import stream_source
from wharfline.streaming.ingest import ingest_csv
from wharfline.streaming.sinks import append_to_table, commit_batches, await_queries
from wharfline.versioned.table import VersionedTable


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_fleet_city_stats", ["shipments"]),
        ("stream_fleet_staff_geo", ["staff_legacy", "staff_modern", "city_master"]),
        ("stream_crew_upsert", ["crew_extracts"]),
        ("stream_api_signups", ["landing_files"]),
    ],
)
def test_handles_out_of_order_input_across_runs(
    spark, sample_tables, workspace, tmp_path, name, tables
):
    for is_newer_half in (True, False):
        for table in tables:
            rows = pq.read_table(f"{sample_tables}/{table}.parquet")
            append_source_file(
                tmp_path,
                table,
                rows[len(rows) // 2 :] if is_newer_half else rows[: len(rows) // 2],
            )
        result_df = all_jobs()[name](spark, tmp_path, workspace)
    assert_rows_equal(result_df, run_duckdb_query(sample_tables, sql_definition(name)))


@pytest.mark.parametrize("source_format", ["parquet", "csv"])
def test_missing_source_path_raises(spark, tmp_path, source_format):
    with pytest.raises(FileNotFoundError, match="landing_files"):
        stream_emp_ingest(spark, Source(str(tmp_path / "mistyped"), source_format))


def test_deduplicates_cities_across_restarts(spark, workspace, tmp_path):
    for cities in (
        [("oslo", None, 59, 10), ("pole", None, 90, 0)],
        [("OSLO", None, 59, 10), (None,) * 4],
    ):
        append_source_file(tmp_path, "city_master", cities)
        silver_df = stream_fleet_silver_geotag(spark, tmp_path, workspace)
    assert_rows_equal(
        silver_df.select("city_name", "valid_latitude"),
        [("Oslo", True), ("Pole", False), (None, False)],
    )
    assert workspace.read_report("geotag_quality") == {
        "valid_latitude": {"passed": 1, "failed": 2}
    }


def test_ledger_ingests_each_file_once_including_late_arrivals(
    spark, workspace, tmp_path
):
    land_packed(tmp_path, {"a/first": "é", "a/empty": ""})
    stream_file_ledger(spark, tmp_path, workspace)
    os.utime(land_packed(tmp_path, {"b/late": "é"}), (86400, 86400))
    expected = [
        ("a/first", LANDED_AT, 2, 1, 0),
        ("a/empty", LANDED_AT, 0, 1, 0),
        ("b/late", LANDED_AT, 2, 1, 1),
    ]
    for _ in range(2):
        assert_rows_equal(stream_file_ledger(spark, tmp_path, workspace), expected)


def test_batch_replay_after_crash_is_idempotent(spark, workspace, tmp_path):
    def append_then_crash(table, batch_df, batch_id, **commit_options):
        table.append(batch_df, **commit_options)
        raise RuntimeError("crashing on purpose")

    land_packed(tmp_path, {"a/file": "text"})
    stream_df = open_feed(spark, tmp_path).stream()
    with pytest.raises(StreamingQueryException, match="on purpose"):
        await_queries(commit_batches(stream_df, workspace, "files", append_then_crash))
    await_queries(commit_batches(stream_df, workspace, "files", append_then_crash))
    assert VersionedTable.named(workspace, "files").read().count() == 1


def test_schema_evolves_across_runs(spark, workspace, tmp_path):
    source = Source(str(tmp_path), "csv")
    for files in (
        {"emp/1": "id,name\n1,a"},
        {"emp/2": "city,id,floor\nOslo,2,3", "emp/3": "dept\n"},
    ):
        land_in_folder(tmp_path, files)
        employees_df = stream_emp_add_columns(spark, source, workspace)
    expected = [("emp/1", 1, None, None), ("emp/2", 2, "Oslo", None)]
    assert_rows_equal(employees_df.select("file_path", "id", "city", "year"), expected)
    columns = ["id", "name", "age", "city", "dept", "floor"]
    assert (
        SchemaStore(spark, workspace.path("schemas")).get("bronze/employees_wide").names
        == columns
    )
    assert VersionedTable.named(workspace, "bronze/employees_wide").read().columns == [
        "file_path",
        *columns,
    ]


def test_ingest_limits_batch_size_and_optionally_fails_on_unknown_columns(
    spark, workspace, tmp_path
):
    source = Source(str(tmp_path), "csv")
    land_in_folder(tmp_path, {"emp/1": "id\n1", "emp/deep/2": "age,id\n20,2"})
    stream_emp_ingest(
        spark, source, workspace, fail_on_unknown_columns=True, files_per_batch=1
    )
    commits_dir = Path(
        workspace.path("progress/bronze/employees/commits").removeprefix("file:")
    )
    assert len(list(commits_dir.glob("[0-9]*"))) == 2

    land_in_folder(tmp_path, {"emp/3": "id,dept\n3,x"})
    with pytest.raises(
        StreamingQueryException, match="emp/3 has unknown columns: dept"
    ):
        stream_emp_ingest(spark, source, workspace, fail_on_unknown_columns=True)
    assert workspace.table("bronze/employees").count() == 2
    assert_rows_equal(
        stream_emp_ingest(spark, source, workspace).select("id"), [(1,), (2,), (3,)]
    )


def test_ingest_with_trigger_interval_stays_active_and_uses_stored_schema(
    spark, workspace, tmp_path
):
    land_packed(tmp_path, {"emp/1": "id,name\n1,a"})
    stream_df = open_feed(spark, tmp_path, "emp").stream()
    await_queries(ingest_csv(stream_df, workspace, "people", "id int"))
    query = ingest_csv(
        stream_df, workspace, "people", "name string", interval="100 milliseconds"
    )
    try:
        land_packed(tmp_path, {"emp/2": "name,id\nb,2"})
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(workspace.table("people"), [("emp/1", 1), ("emp/2", 2)])


def test_rescued_rows_are_counted(spark, workspace, tmp_path):
    land_packed(tmp_path, {"emp/1": "id,name,dept\n1,a,\nx,b,d,e"})
    assert_rows_equal(
        stream_emp_rescue(spark, tmp_path, workspace).select("rescued_data"),
        [(None,), ("id=x;dept=d;_c3=e",)],
    )
    assert workspace.read_report("employee_rescue") == {"rows": 2, "rescued_rows": 1}


def test_infers_schema_from_initial_files_and_rescues_later_mismatches(
    spark, workspace, tmp_path
):
    initial_files = {
        "tolls/1": "id,day,fee\r\n1,2025-01-31,2\r\n\r\n,,0.5",
        "tolls/2": "",
    }
    for files in (
        {"other/1": "a\nb"},
        initial_files,
        {"tolls/3": "fee,id,gate\nfree,3,A"},
    ):
        land_packed(tmp_path, files)
        tolls_df = stream_feed_ingest(spark, tmp_path, workspace, feed="tolls")
    expected = [
        (1, date(2025, 1, 31), 2.0, None),
        (None, None, 0.5, None),
        (3, None, None, "fee=free;gate=A"),
    ]
    assert_rows_equal(tolls_df.select("id", "day", "fee", "rescued_data"), expected)


def test_inferred_schema_preserves_all_values(spark, awkward_tables):
    sales_df = stream_feed_ingest(spark, awkward_tables).drop(
        "file_path", "rescued_data"
    )
    column_stats = zip(
        sales_df.dtypes,
        sales_df.agg(*map(F.count, sales_df.columns)).first(),
        strict=True,
    )
    from_clause = (
        f"FROM ({sql_definition('landed_schema_inference')}) WHERE feed = 'branches'"
    )
    expected = run_duckdb_query(
        awkward_tables, f"SELECT column_name, inferred_type, value_count {from_clause}"
    )
    assert_rows_equal(
        expected, [(*column, value_count) for column, value_count in column_stats]
    )


def test_registrations_are_written_to_file_and_table_sinks(spark, workspace, tmp_path):
    for path in ("api/1", "api/2"):
        land_packed(tmp_path, {path: '{"data": {"uid": "same"}}'})
        table_df = stream_api_registrations(spark, tmp_path, workspace)
    files_df = spark.read.parquet(workspace.path("bronze/registration_files")).dropna(
        subset="ingested_at"
    )
    for sink_df in (table_df, files_df):
        assert_rows_equal(
            sink_df.select("file_path", "uid"), [("api/1", "same"), ("api/2", "same")]
        )


def test_table_sink_adds_new_columns(spark, workspace, tmp_path):
    for city, columns in (("Oslo", ["city_name"]), ("Rome", ["city_name", "country"])):
        append_source_file(tmp_path, "city_master", [(city, "Italy", None, None)])
        await_queries(
            append_to_table(
                stream_source(spark, tmp_path, "city_master").select(*columns),
                workspace,
                "cities",
            )
        )
    assert_rows_equal(workspace.table("cities"), [("Oslo", None), ("Rome", "Italy")])
