"""Tests for job side effects: output directories, tables, views, reports and incremental state."""

import logging
import re
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward_rows import make_contact, make_purchase, make_shipment
from tests.support import (
    assert_rows_equal,
    append_source_file,
    get_executed_plan,
    land_packed,
    collect_rows,
    run_duckdb_query,
)
from wharfline.plans.crew.jobs import (
    crew_change_cycle,
    crew_incremental_append,
    crew_initial_copy,
    crew_missed_changes,
    crew_overwrite_sync,
    crew_purge_absent,
    crew_version_history,
    crew_workload_refresh,
)
from wharfline.plans.customers.exports import (
    customer_format_migration,
    customer_pilot_extract,
)
from wharfline.plans.customers.quality import (
    customer_surrogate_keys,
    customer_voter_view,
)
from wharfline.plans.feeds.csv_feeds import (
    customer_csv_quarantine,
    daily_schema_merge,
    landed_schema_inference,
)
from wharfline.plans.fleet.layers import (
    fleet_gold_core,
    fleet_gold_partition_by_hub,
    fleet_medallion_run,
)
from wharfline.plans.fleet.upkeep import fleet_unneeded_files
from wharfline.plans.ingestion.jobs import stream_emp_add_columns
from wharfline.plans.purchases.loads import (
    BY_DAY_DATASET,
    read_purchases_between,
    purchases_partition_by_day,
)
from wharfline.plans.purchases.reports import purchases_approx_distinct
from wharfline.plans.registry import sql_definition
from wharfline.plans.retail.datasets import retail_load
from wharfline.plans.staff.jobs import staff_cleanse
from wharfline.sources.delimited import parse_by_header
from wharfline.sources.jdbc import DatabaseTable
from wharfline.sources.landing import open_feed
from wharfline.sources.schemas import MAX_COLUMNS, build_inferred_schema
from wharfline.sources.tables import SCHEMAS, read_source
from wharfline.versioned.incremental import SnapshotCdcPipeline, filter_after_watermark
from wharfline.versioned.table import VersionedTable


def make_march_timestamp(day):
    return datetime(2025, 3, day, 1, 2, 3, 456789, UTC)


def test_medallion_layers_run_independently_and_can_be_rerun(
    spark, sample_tables, workspace
):
    assert (
        fleet_medallion_run(spark, sample_tables, workspace, layers=["bronze"]).count()
        == 3
    )
    fleet_medallion_run(
        spark,
        "no source needed",
        workspace,
        layers=["silver"],
        run_date=date(2030, 1, 1),
    )
    # Simulate a new session without a metastore: the directories exist but the tables are not registered.
    for dataset in ("silver/staff", "silver/geotag", "silver/shipments"):
        spark.sql(f"DROP TABLE {workspace.table_name(dataset)}")
    gold_only_counts = collect_rows(
        fleet_medallion_run(spark, "no source needed", workspace, layers=["gold"])
    )
    run_dates = workspace.table("silver/shipments").selectExpr(
        "shipment_date + days_since_shipment"
    )
    assert_rows_equal(run_dates.dropna().distinct(), [(date(2030, 1, 1),)])

    counts = fleet_medallion_run(spark, sample_tables, workspace)
    assert_rows_equal(
        counts, run_duckdb_query(sample_tables, sql_definition("fleet_medallion_run"))
    )
    assert_rows_equal(counts.filter("layer = 'gold'"), gold_only_counts)
    core_df = workspace.table("gold/core")
    assert (
        "ingestion_timestamp" in core_df.columns
        and "staff_full_name" not in core_df.columns
    )
    assert_rows_equal(spark.table(workspace.table_name("gold/core")), core_df)
    for dataset in ("core", "wide", "top_three", "driver_gaps", "hub_costs"):
        stored_df = workspace.table(f"gold/{dataset}").drop("ingestion_timestamp")
        assert_rows_equal(
            stored_df,
            run_duckdb_query(sample_tables, sql_definition(f"fleet_gold_{dataset}")),
        )
    assert (
        fleet_gold_core(spark, "no source needed", workspace, reuse_inputs=True).count()
        == core_df.count()
    )
    with pytest.raises(ValueError, match="layers must be"):
        fleet_medallion_run(spark, sample_tables, workspace, layers=["platinum"])


def test_hub_filter_prunes_partitions(spark, sample_tables, workspace):
    hub_df = fleet_gold_partition_by_hub(spark, sample_tables, workspace)
    report = workspace.read_report("partition_pruning")
    assert "= New_York-" in report["partition_filters"][0]
    assert report["files_read"] == 1 < report["files_in_table"]
    assert re.search(
        r"PartitionFilters: .*hub_folder#\d+ = New_York-", get_executed_plan(hub_df)
    )


def test_path_unsafe_hub_names_round_trip(spark, workspace, tmp_path):
    hubs = ["", "A\0b", "É" + "é" * 300]
    append_source_file(tmp_path, "staff_legacy", [])
    append_source_file(
        tmp_path,
        "staff_modern",
        [(1, "Ann", None, None, None, hub, None) for hub in hubs],
    )
    append_source_file(
        tmp_path, "city_master", [(hub, None, None, None) for hub in hubs]
    )
    append_source_file(tmp_path, "shipments", [make_shipment(1)])
    hub_df = fleet_gold_partition_by_hub(spark, tmp_path, workspace, city=hubs[-1])
    assert_rows_equal(hub_df.select("origin_hub_city"), [(hubs[-1],)])
    assert_rows_equal(
        workspace.table("gold/wide_by_hub").select("origin_hub_city"), zip(hubs)
    )


def test_date_range_prunes_partitions_in_new_session(spark, workspace, tmp_path):
    append_source_file(
        tmp_path,
        "purchases",
        [make_purchase(1, 1.0, f"03-0{day}-2025", txnid=day) for day in range(5)],
    )
    purchases_partition_by_day(spark, tmp_path, workspace)
    spark.sql(f"DROP TABLE {workspace.table_name(BY_DAY_DATASET)}")
    purchases_df = read_purchases_between(workspace, date(2025, 3, 2), date(2025, 3, 3))
    assert_rows_equal(purchases_df.select("txnid"), [(2,), (3,)])
    assert "PartitionFilters: [isnotnull(txn_date" in get_executed_plan(purchases_df)


def test_daily_files_are_appended_once_with_schema_evolution(
    spark, workspace, tmp_path
):
    for files in (
        {"daily/1": "custid,name\n1,a"},
        {"daily/2": "lname,custid,Floor\nb,2,3"},
        {},
    ):
        land_packed(tmp_path, files)
        merged_df = daily_schema_merge(spark, tmp_path, workspace)
    assert_rows_equal(
        merged_df,
        [
            ("daily/1", "1", "a", None, None, None),
            ("daily/2", "2", None, None, None, "b"),
        ],
    )
    assert [
        len(version.schema)
        for version in VersionedTable.named(workspace, "feeds/daily").versions()
    ] == [3, 5, 5]


def test_file_exceeding_max_columns_loads_without_data_loss(spark, workspace, tmp_path):
    filler = ",".join(f"n{i}" for i in range(9999))
    land_packed(
        tmp_path,
        {
            f"{feed}/odd": f"{filler},lname,city\n{filler},Lee,Oslo"
            for feed in ("daily", "emp")
        },
    )
    columns_df = landed_schema_inference(spark, tmp_path, workspace)
    assert_rows_equal(
        columns_df.groupBy("feed").count(), [("daily", 10_001), ("emp", 10_001)]
    )
    assert len(build_inferred_schema(columns_df, "daily")) == MAX_COLUMNS
    for new_files in ({}, {"daily/plain": "lname\nRoy", "emp/plain": "city\nRome"}):
        land_packed(tmp_path, new_files)
        daily_df, employees_df = (
            job(spark, tmp_path, workspace)
            for job in (daily_schema_merge, stream_emp_add_columns)
        )
    assert_rows_equal(daily_df.select("lname"), [("Lee",), ("Roy",)])
    assert_rows_equal(employees_df.select("city"), [("Oslo",), ("Rome",)])
    stored_df = workspace.table("feeds/daily").selectExpr(
        "lname", "array_size(other_fields)", "other_fields[7].value"
    )
    assert_rows_equal(stored_df, [(None, 10_001, "n7"), ("Roy", None, None)])


def test_unneeded_files_are_reported_but_not_deleted_across_runs(
    spark, workspace, tmp_path
):
    append_source_file(tmp_path, "staff_legacy", [("1", "Ann", None, None, None)] * 2)
    append_source_file(
        tmp_path, "staff_modern", [(2, "Bob", None, None, None, None, None)] * 3
    )
    files_df = fleet_unneeded_files(spark, tmp_path, workspace)
    version_ranges = files_df.groupBy("first_version", "last_version", "unneeded").sum(
        "row_count"
    )
    assert_rows_equal(
        version_ranges,
        [(0, 0, True, 5), (1, 2, False, 2), (2, 2, False, 3), (3, 3, False, 5)],
    )
    sizes = [
        Path(file.file_path.removeprefix("file:")).stat().st_size
        for file in files_df.filter("unneeded").collect()
    ]
    assert workspace.read_report("unneeded_files") == {
        "files": len(sizes),
        "bytes": sum(sizes),
    }
    assert workspace.table("upkeep/unneeded_files").count() == len(sizes)
    rerun_df = fleet_unneeded_files(
        spark,
        "no source needed",
        table=workspace.path("silver/staff_loads"),
        retain_hours=71,
    )
    assert_rows_equal(
        rerun_df, files_df.withColumn("unneeded", F.col("last_version") < 3)
    )


def test_cdc_resumes_after_crash_between_capture_and_apply(
    spark, workspace, tmp_path, monkeypatch
):
    append_source_file(
        tmp_path,
        "crew_extracts",
        [
            make_contact(1, 1),
            make_contact(2, 1),
            make_contact(2, 4, role=None),
            make_contact(3, 4),
        ],
    )
    original_capture = SnapshotCdcPipeline.capture

    def capture_then_crash(*args):
        original_capture(*args)
        raise RuntimeError("crashing on purpose")

    monkeypatch.setattr(SnapshotCdcPipeline, "capture", capture_then_crash)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="on purpose"):
            crew_change_cycle(spark, tmp_path, workspace)
    dimension_df = crew_change_cycle(spark, tmp_path, workspace).select(
        "shipment_id", "from_extract", "closed_by"
    )
    assert_rows_equal(
        dimension_df, [(1, 1, "delete"), (2, 1, "update"), (2, 4, None), (3, 4, None)]
    )
    metrics = [
        version.metrics
        for version in VersionedTable.named(workspace, "crew/change_feed").versions(
            since=1
        )
    ]
    assert metrics == [
        {"inserted": 2, "updated": 0, "deleted": 0},
        {"inserted": 1, "updated": 1, "deleted": 1},
    ]


def test_workload_refresh_appends_each_report_once_from_existing_mirror(
    spark, workspace, tmp_path
):
    append_source_file(tmp_path, "shipments", [make_shipment(1)])
    append_source_file(
        tmp_path, "crew_extracts", [make_contact(1, 1), make_contact(2, 3)]
    )
    crew_overwrite_sync(spark, tmp_path, workspace)
    append_source_file(tmp_path, "crew_extracts", [make_contact(1, 4)])
    for sync, expected in [(False, [(1, 1), (3, 0)]), (True, [(1, 1), (3, 0), (4, 1)])]:
        reports_df = crew_workload_refresh(spark, tmp_path, workspace, sync=sync)
        assert_rows_equal(reports_df.select("extract_no", "shipment_count"), expected)
    assert_rows_equal(
        spark.table(workspace.table_name("gold/crew_workload")), reports_df
    )


def test_cleansing_reports_row_counts_per_step(spark, sample_tables, workspace):
    cleansed_df = staff_cleanse(spark, sample_tables, workspace)
    report = workspace.read_report("staff_cleansing")
    assert (
        report["raw_rows"]
        > report["complete_rows"]
        > report["distinct_rows"]
        == cleansed_df.count()
    )
    deduplicated_df = workspace.table("staff/one_per_shipment")
    assert_rows_equal(
        deduplicated_df.select("shipment_id"),
        cleansed_df.select("shipment_id").distinct(),
    )


def test_quarantine_counts_good_and_bad_records(spark, sample_tables, workspace):
    records_df = customer_csv_quarantine(spark, sample_tables, workspace)
    good_count = workspace.table("feeds/customers").count()
    bad_count = records_df.dropna(subset="error_rec").count()
    assert workspace.read_report("customer_quarantine") == {
        "good_rows": good_count,
        "bad_rows": bad_count,
    }
    assert good_count + bad_count == records_df.count() and bad_count > 0


def test_inferred_schema_is_reusable_without_data_loss(spark, sample_tables, workspace):
    columns_df = landed_schema_inference(
        spark, sample_tables, workspace, feeds=["branches"]
    )
    schema = build_inferred_schema(
        workspace.table("feeds/inferred_columns"), "branches"
    )
    sales_df = parse_by_header(
        open_feed(spark, sample_tables, "branches").headed_lines(), schema
    )
    non_null_counts = (
        sales_df.agg(*(F.count(name).alias(name) for name in schema.names))
        .first()
        .asDict()
    )
    assert non_null_counts == dict(
        collect_rows(columns_df.select("column_name", "value_count"))
    )


def test_extracts_overwrite_previous_output(spark, sample_tables, workspace):
    customer_pilot_extract(spark, sample_tables, workspace)
    actors_df = customer_pilot_extract(
        spark, sample_tables, workspace, profession="Actor"
    )
    assert_rows_equal(
        actors_df,
        run_duckdb_query(sample_tables, "FROM cust_master WHERE profession = 'Actor'"),
    )
    assert_rows_equal(
        spark.read.json(workspace.path("exports/profession_json"), actors_df.schema),
        actors_df,
    )


def test_exports_respect_file_count_and_reject_unsupported_formats(
    spark, sample_tables, workspace
):
    exported_df = customer_format_migration(
        spark, sample_tables, workspace, targets=["table"], files=3
    )
    assert len(exported_df.inputFiles()) == 3
    assert (
        spark.catalog.getTable(workspace.table_name("exports/customers")).tableType
        == "MANAGED"
    )
    with pytest.raises(ValueError, match="unsupported format"):
        customer_format_migration(
            spark, sample_tables, workspace, targets=["csv", "xlsx"]
        )


def test_exports_preserve_control_characters_where_supported(spark, tmp_path):
    # These malformed names are synthetic test data.
    names = [
        "\0",
        "a\0b",
        '\0,"|',
        "\x01z",
        "\x1a",
        "\x7f",
        "\ufeffa",
        "a\u2028b",
        "\x85",
        "\r",
        "a\r",
        "\n",
        " \n ",
    ]
    customers = [(None, name, name, None, name) for name in names]
    append_source_file(tmp_path, "cust_master", customers)
    xml_safe_names = [re.sub("[\0\x01\x1a]", "\ufffd", name) for name in names]
    expected = [
        (target, *row)
        for target in ("csv", "json", "parquet", "orc", "table")
        for row in customers
    ]
    expected += [("xml", None, name, name, None, name) for name in xml_safe_names]
    assert_rows_equal(customer_format_migration(spark, tmp_path), expected)


def test_surrogate_keys_are_unique(spark, awkward_tables):
    keyed_df = customer_surrogate_keys(spark, awkward_tables)
    assert_rows_equal(
        keyed_df.drop("customer_sk"), read_source(spark, awkward_tables, "cust_master")
    )
    assert (
        keyed_df.filter("customer_sk >= 0").select("customer_sk").distinct().count()
        == keyed_df.count()
    )


def test_approx_distinct_counts_are_within_tolerance(spark, larger_tables):
    estimates = collect_rows(purchases_approx_distinct(spark, larger_tables))
    assert len(estimates) == 9
    for column, non_null_count, estimate in estimates:
        [exact] = collect_rows(
            run_duckdb_query(
                larger_tables,
                f"SELECT count({column}), count(DISTINCT {column}) FROM purchases",
            )
        )
        assert (non_null_count, estimate) == (
            exact[0],
            pytest.approx(exact[1], rel=0.05, abs=2),
        )


def test_registered_views_and_functions_are_available_in_spark_sql(
    spark, sample_tables, workspace, caplog
):
    with caplog.at_level(logging.INFO, "wharfline"):
        assert_rows_equal(
            retail_load(spark, sample_tables, workspace),
            spark.sql("SELECT * FROM mall_invoices"),
        )
    assert "mall_customers: {'schema': 'struct<customer_id:string" in caplog.text
    assert len(workspace.read_report("mall_invoices")["first_rows"]) == 5
    voters_df = customer_voter_view(spark, sample_tables).select(
        "custid", "age_category"
    )
    assert_rows_equal(
        spark.sql("SELECT custid, age_category(age) FROM shop_customers"), voters_df
    )


def test_mirror_sync_resumes_from_first_unmerged_extract(spark, workspace, tmp_path):
    for extracts in (
        [make_contact(1, 1), make_contact(2, 1)],
        [make_contact(2, 5, role=None), make_contact(3, 5)],
        [],
    ):
        append_source_file(tmp_path, "crew_extracts", extracts)
        mirror_df = crew_overwrite_sync(spark, tmp_path, workspace)
    assert_rows_equal(
        mirror_df.select("shipment_id", "role", "inserted_in"),
        [(2, None, 1), (3, "Driver", 5)],
    )
    merge_metrics = [
        version.metrics
        for version in VersionedTable.named(workspace, "crew/mirror").versions(since=1)
    ]
    assert merge_metrics == [
        {"inserted": 2, "updated": 0, "deleted": 0},
        {"inserted": 1, "updated": 1, "deleted": 1},
    ]


def test_history_load_resumes_and_purge_is_idempotent(spark, workspace, tmp_path):
    for extracts in (
        [make_contact(1, 1, make_march_timestamp(1)), make_contact(2, 1)],
        [make_contact(1, 2, make_march_timestamp(2))],
    ):
        append_source_file(tmp_path, "crew_extracts", extracts)
        crew_version_history(spark, tmp_path, workspace)
    assert_rows_equal(
        spark.sql("SELECT shipment_id, updated_at FROM crew_current"),
        [(1, make_march_timestamp(2)), (2, None)],
    )
    assert_rows_equal(
        spark.sql("SELECT updated_at, valid_to FROM crew_earlier"),
        [(make_march_timestamp(1), make_march_timestamp(2))],
    )
    for deleted_count in (1, 0):
        assert_rows_equal(
            crew_purge_absent(spark, tmp_path, workspace).select(
                "shipment_id", "extract_no"
            ),
            [(1, 1), (1, 2)],
        )
        assert VersionedTable.named(workspace, "crew/history").latest().metrics == {
            "deleted": deleted_count
        }


def test_parallel_jdbc_initial_load_runs_only_once(spark, frame, workspace):
    # The database is embedded in the test process, so no port is opened.
    database = DatabaseTable(
        "jdbc:derby:memory:crew;create=true", "crew", '"shipment_id"', connections=3
    )
    rows = [
        make_contact(shipment_id, 1, make_march_timestamp(1))[:-1]
        for shipment_id in (None, -5, *range(20), 10**12)
    ]
    contacts_df = frame(SCHEMAS["crew_extracts"].removesuffix(", extract_no int"), rows)
    contacts_df.coalesce(1).write.jdbc(database.url, database.table)
    assert_rows_equal(crew_initial_copy(spark, database, workspace), rows)

    new_row = make_contact(99, 1, make_march_timestamp(2))[:-1]
    frame(contacts_df.schema, [new_row]).write.jdbc(
        database.url, database.table, "append"
    )
    assert_rows_equal(crew_initial_copy(spark, database, workspace), rows)
    changes_df = filter_after_watermark(
        VersionedTable.named(workspace, "crew/bronze"),
        database.read(spark),
        "updated_at",
    )
    assert_rows_equal(changes_df, [new_row])
    assert "*GreaterThan(updated_at" in get_executed_plan(changes_df)


def test_jdbc_source_changes_are_tracked_across_runs(spark, frame, workspace):
    database = DatabaseTable(
        "jdbc:derby:memory:live;create=true", "crew", '"shipment_id"', connections=2
    )
    same_timestamp_update = make_contact(1, 2, make_march_timestamp(1), "Loader")
    late_commit = make_contact(4, 2, make_march_timestamp(1))
    snapshots = [
        [
            make_contact(1, 1, make_march_timestamp(1)),
            make_contact(2, 1, make_march_timestamp(2)),
        ],
        [
            same_timestamp_update,
            make_contact(3, 2, make_march_timestamp(3)),
            late_commit,
        ],
    ]
    for snapshot in snapshots:
        snapshot_df = (
            frame(SCHEMAS["crew_extracts"], snapshot).drop("extract_no").coalesce(1)
        )
        snapshot_df.write.jdbc(database.url, database.table, "overwrite")
        history_df = crew_incremental_append(spark, database, workspace)
        mirror_df = crew_overwrite_sync(spark, database, workspace)
    assert_rows_equal(
        history_df.select("shipment_id", "extract_no"), [(1, 1), (2, 1), (3, 2)]
    )
    assert_rows_equal(
        mirror_df,
        [make_contact(1, 1, make_march_timestamp(1), "Loader"), *snapshots[1][1:]],
    )
    missed_df = crew_missed_changes(spark, database, workspace)
    assert_rows_equal(
        missed_df,
        [(*same_timestamp_update[:-1], "stale"), (*late_commit[:-1], "missing")],
    )
