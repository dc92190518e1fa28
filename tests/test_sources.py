"""Tests for readers and writers: source formats, landing zones, the catalog and databases."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward_rows import EDGE_CASE_FILES
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    land_in_folder,
    land_packed,
    collect_rows,
    run_duckdb_query,
)
from wharfline import Source
from wharfline.plans.registry import all_jobs, sql_definition
from wharfline.sources.catalog import create_file_view, define_table, insert_into
from wharfline.sources.delimited import (
    BadRecordError,
    apply_bad_record_policy,
    parse_by_header,
    parse_by_position,
)
from wharfline.sources.files import FORMATS, LOSSLESS_OPTIONS, read_files, write_files
from wharfline.sources.landing import open_feed
from wharfline.sources.schemas import SchemaStore, add_missing_columns
from wharfline.sources.tables import SCHEMAS, read_source, register_sources

CITIES = [('A, "b"', None, Decimal("1.5"), Decimal("-2")), ("C", "D", None, None)]


@pytest.fixture(scope="module", params=["packed", "folder"])
def landing(request, tmp_path_factory):
    """Create a packed or folder-based landing zone containing the same edge-case files."""
    landing_dir = tmp_path_factory.mktemp("landing zone")
    (land_packed if request.param == "packed" else land_in_folder)(
        landing_dir, EDGE_CASE_FILES
    )
    return Source(str(landing_dir), "parquet" if request.param == "packed" else "csv")


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_format_round_trip(spark, frame, tmp_path, file_format):
    rows = [(None, None), (1, ' a,"b"\n<c> '), (2, "é"), (2, "é"), (-(2**31), " ")]
    df = frame("id int, text string", rows).coalesce(1)
    options = LOSSLESS_OPTIONS.get(file_format, {})
    write_files(df, str(tmp_path), file_format, files=2, **options)
    assert len(list(tmp_path.glob("part-*"))) == 2
    assert_rows_equal(
        read_files(spark, [str(tmp_path)], file_format, df.schema, **options), df
    )


def test_read_files_passes_through_spark_options(spark, frame, tmp_path):
    (tmp_path / "text/north").mkdir(parents=True)
    (tmp_path / "text/north/sales.csv").write_text("id|amount\n1|2.5\nx|3.5\n")
    (tmp_path / "text/notes.csv").write_text("not sales")
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "sales*",
        "sep": "|",
        "header": True,
    }
    inferred_df = read_files(
        spark, str(tmp_path / "text"), "csv", inferSchema=True, **options
    )
    assert inferred_df.dtypes == [("id", "string"), ("amount", "double")]
    schema = "id int, amount double, raw string"
    typed_df = read_files(
        spark,
        str(tmp_path / "text"),
        "csv",
        schema,
        columnNameOfCorruptRecord="raw",
        **options,
    )
    assert_rows_equal(typed_df, [(1, 2.5, None), (None, 3.5, "x|3.5")])

    for daily_df in (frame("id int", [(1,)]), frame("name string, id int", [("b", 2)])):
        write_files(daily_df, str(tmp_path / "days"), "parquet", "append")
    merged_df = read_files(spark, str(tmp_path / "days"), "parquet", mergeSchema=True)
    assert_rows_equal(merged_df.select("id", "name"), [(1, None), (2, "b")])


def test_rejects_unsupported_formats(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="unsupported format 'xlsx'"):
        Source(str(tmp_path), "xlsx")
    with pytest.raises(ValueError, match="unsupported format"):
        read_files(spark, str(tmp_path), "xlsx")
    with pytest.raises(ValueError, match="unsupported format"):
        write_files(frame("a int", []), str(tmp_path), "xlsx")


def test_read_source_supports_csv_json_and_catalog_tables(
    spark, frame, workspace, tmp_path
):
    cities_df = frame(SCHEMAS["city_master"], CITIES)
    (tmp_path / "city_master.csv").write_text(
        'city_name,country,latitude,longitude\n"A, ""b""",,1.5,-2\nC,D,,\n'
    )
    records = [dict(zip(cities_df.columns, row, strict=True)) for row in CITIES]
    (tmp_path / "city_master.json").write_text(
        json.dumps(records, indent=2, default=float)
    )
    (tmp_path / "city_master.jsonl").write_text(
        "\n".join(json.dumps(city, default=float) for city in records)
    )
    workspace.publish(cities_df, "city_master")
    folder = str(tmp_path)
    mixed_source = Source(folder, "orc", {"city_master": "jsonl"})
    for source in (
        Source(folder, "csv"),
        Source(folder, "json"),
        mixed_source,
        Source(workspace.namespace, "table"),
    ):
        assert_rows_equal(read_source(spark, source, "city_master"), CITIES)


def test_sources_and_files_are_queryable_as_sql_views(spark, sample_tables, tmp_path):
    register_sources(spark, sample_tables, "city_master")
    (tmp_path / "wanted.csv").write_text("New York|3\n")
    create_file_view(
        spark, "wanted", str(tmp_path), "csv", "city_name string, visits int", sep="|"
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM wanted SEMI JOIN city_master USING (city_name)"),
        [("New York", 3)],
    )


@pytest.mark.parametrize(
    ("paths", "name_pattern", "expected"),
    [
        ("customers", "odd*", ["customers/odd.csv"]),
        ("branches", "sales*", ["branches/a b/c+d/sales"]),
        (["daily/new.csv", "addresses"], "*", ["addresses/odd.csv", "daily/new.csv"]),
        ("*/o?d.csv", "*", ["addresses/odd.csv", "customers/odd.csv", "emp/odd.csv"]),
    ],
)
def test_feed_selects_files_by_folder_list_or_glob(
    spark, landing, paths, name_pattern, expected
):
    files_df = (
        open_feed(spark, landing, paths, name_pattern)
        .files()
        .select("file_path", "body")
    )
    assert_rows_equal(files_df, [(path, EDGE_CASE_FILES[path]) for path in expected])


def test_each_file_is_parsed_with_its_own_header(spark, landing):
    lines_df = open_feed(spark, landing, "regional").headed_lines()
    parsed_df = parse_by_header(lines_df, "cid bigint, fname string").drop("file_path")
    assert_rows_equal(parsed_df, [(1, " "), (2, "f"), (None, None), (3, " ")])


def test_folder_feed_includes_empty_blank_and_hidden_files(spark, workspace, tmp_path):
    bodies = {
        "a": "x,y\n1",
        "_b": "x\n1,2",
        ".c": "x\n1",
        "_d/e": "x",
        "_f=1/g": "x",
        "empty": "",
        "blank": "\n \n",
    }
    files = {f"staff/{name}": body for name, body in bodies.items()}
    source = Source(str(tmp_path), "csv")
    ignored_files = {
        "staff/_temporary/part": "x",
        "staff/upload._COPYING_": "",
        "staff/.gone.crc": "x",
    }
    land_in_folder(tmp_path, files | ignored_files)
    land_packed(tmp_path, files)
    jobs = all_jobs()
    assert_rows_equal(
        jobs["staff_ragged_rows"](spark, source),
        jobs["staff_ragged_rows"](spark, tmp_path),
    )
    drift_df = jobs["landed_header_drift"](spark, source).select(
        "header", "file_count", "record_count"
    )
    assert_rows_equal(drift_df, [("x,y", 1, 1), ("x", 4, 2), (None, 2, 0)])
    for new_files in ({}, {"_top/new": "text"}):
        land_in_folder(tmp_path, new_files)
        ledger_df = jobs["stream_file_ledger"](spark, source, workspace)
        expected = [(path, len(body), 1) for path, body in (files | new_files).items()]
        assert_rows_equal(
            ledger_df.select("file_path", "size_bytes", "times_ingested"), expected
        )


@pytest.mark.parametrize(
    "name",
    [
        "daily_schema_merge",
        "address_quoted_csv",
        "landed_schema_inference",
        "regional_feed_to_table",
    ],
)
def test_job_results_match_for_folder_and_packed_sources(
    spark, sample_tables, tmp_path, name
):
    files = run_duckdb_query(
        sample_tables,
        "SELECT file_path, body FROM landing_files WHERE file_path NOT LIKE 'api/%'",
    )
    land_in_folder(tmp_path, dict(collect_rows(files)))
    assert_rows_equal(
        all_jobs()[name](spark, Source(str(tmp_path), "csv")),
        run_duckdb_query(sample_tables, sql_definition(name)),
    )


def test_header_applies_to_all_splits_of_large_file(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    body = (
        "\n" * 3000
        + "# note\nb;a\r\n"
        + "".join(f"x;{number}\r\n" for number in range(1000))
        + "b;a"
    )
    land_in_folder(tmp_path, {"feed/large.csv": body})
    feed = open_feed(spark, Source(str(tmp_path), "csv"), "feed")
    assert feed.lines().select(F.spark_partition_id()).distinct().count() > 2
    parsed_df = parse_by_header(feed.headed_lines("#"), "a int, b string", ";").drop(
        "file_path"
    )
    assert_rows_equal(
        parsed_df, [*((number, "x") for number in range(1000)), (None, "b")]
    )


def test_packed_feed_pushes_down_path_filter(spark, sample_tables):
    assert "StringStartsWith(file_path,emp" in get_executed_plan(
        open_feed(spark, sample_tables, "emp").files()
    )


def test_bad_record_policies(frame):
    lines_df = frame(
        "file_path string, line string",
        [("f", "1|2024-01-31"), ("f", "|"), ("g", "x|2024-01-31")],
    )
    parsed_df = parse_by_position(lines_df, "id int, day date", "|")
    assert_rows_equal(
        apply_bad_record_policy(parsed_df, "keep").select("id"),
        [(1,), (None,), (None,)],
    )
    assert_rows_equal(
        apply_bad_record_policy(parsed_df, "drop").select("day"),
        [(date(2024, 1, 31),), (None,)],
    )
    assert (
        apply_bad_record_policy(parsed_df.filter("file_path = 'f'"), "fail").count()
        == 2
    )
    with pytest.raises(BadRecordError, match=r"in g: 'x\|2024-01-31'"):
        apply_bad_record_policy(parsed_df, "fail")
    with pytest.raises(ValueError, match="unknown policy"):
        apply_bad_record_policy(parsed_df, "mend")


def test_duplicate_header_column_is_rescued(frame):
    df = frame(
        "file_path string, header string, line string, is_header boolean",
        [("f", "id,id", "1,2,3", False)],
    )
    assert_rows_equal(
        parse_by_header(df, "id int", rescue=True), [("f", 1, "id=2;_c2=3")]
    )


def test_schema_evolution_is_order_independent_for_irregular_headers(spark, tmp_path):
    headers = ["City", "city", "CITY", "file_path", "a b", "id"]
    schema = add_missing_columns("id int", headers)
    assert len({name.lower() for name in schema.names}) == 6 and "city" in schema.names
    assert set(add_missing_columns("id int", reversed(headers)).names) == set(
        schema.names
    )
    store = SchemaStore(spark, str(tmp_path))
    assert store.get("feed") is None
    store.put("feed", "id int")
    store.put("feed", schema)
    assert add_missing_columns(store.get("feed"), headers) == schema


def test_insert_matches_columns_by_name_and_creates_partitions(spark, frame, workspace):
    name = workspace.table_name("visits")
    path = workspace.path("visits")
    for _ in range(2):
        define_table(
            spark, name, "city string, visits int", path=path, partition_by=["city"]
        )
        insert_into(
            frame("visits int, city string", [(1, "São Paulo"), (2, None)]), name
        )
    assert_rows_equal(spark.table(name), [(1, "São Paulo"), (2, None)])
    assert len(collect_rows(spark.sql(f"SHOW PARTITIONS {name}"))) == 2
    assert len(list(Path(path.removeprefix("file:")).glob("city=*/part-*"))) == 2
