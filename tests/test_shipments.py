"""Invariant tests for shipment jobs with no fixed expected output: file layouts, estimates and the cost model."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from statistics import fmean

import pytest

from tests.awkward_rows import make_shipment
from tests.support import (
    assert_rows_equal,
    append_source_file,
    collect_rows,
    run_duckdb_query,
)
from wharfline.operators.layout import SORT_BYTES_CONF_KEY
from wharfline.plans.fleet.cost_model import fleet_cost_estimate
from wharfline.plans.registry import sql_definition
from wharfline.plans.shipments.checks import (
    shipments_approx_quartiles,
    shipments_one_per_order,
)
from wharfline.plans.shipments.layout import (
    shipments_cluster_by_id,
    shipments_cluster_city_date,
    shipments_compact,
    table_detail_report,
)
from wharfline.sources.tables import read_source
from wharfline.versioned.table import VersionedTable
from wharfline.versioned.upkeep import cluster


def silver(source, columns, condition="true"):
    silver_sql = sql_definition("fleet_silver_shipments")
    return collect_rows(
        run_duckdb_query(
            source, f"SELECT {', '.join(columns)} FROM ({silver_sql}) WHERE {condition}"
        )
    )


def get_min_max_by_file(rows, column_index):
    values_by_file = defaultdict(list)
    for row in rows:
        if row[column_index] is not None:
            values_by_file[row[-1]].append(row[column_index])
    return sorted((min(values), max(values)) for values in values_by_file.values())


def assert_balanced_files(rows, min_files):
    row_counts = Counter(row[-1] for row in rows).values()
    assert len(row_counts) >= min_files
    assert max(row_counts) < 2 * fmean(row_counts)


def test_files_clustered_by_id_do_not_overlap(spark, awkward_tables, workspace):
    clustered_df = shipments_cluster_by_id(spark, awkward_tables, workspace)
    rows = collect_rows(clustered_df)
    assert_rows_equal(
        clustered_df.drop("file_no"), silver(awkward_tables, clustered_df.columns[:-1])
    )
    assert_balanced_files(rows, 4)
    assert all(
        prev_range[1] <= next_range[0]
        for prev_range, next_range in pairwise(get_min_max_by_file(rows, 0))
    )
    assert VersionedTable.named(workspace, "shipments/by_id").latest().cluster_by == [
        "shipment_id"
    ]


@pytest.mark.parametrize(
    ("hot_city", "copies"), [("c50", 2000), ("c0", 20_000), ("c0", 0)]
)
def test_city_date_clustering_enables_data_skipping_despite_skew(
    spark, workspace, tmp_path, hot_city, copies
):
    days = [f"24-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 12)]
    distinct_rows = [
        make_shipment(i, day=days[i * 7 % len(days)], city=f"c{i % 151}")
        for i in range(4000)
    ]
    duplicate_rows = [make_shipment(0, city=hot_city)] * copies
    append_source_file(
        tmp_path,
        "shipments",
        [*distinct_rows, *duplicate_rows, make_shipment(None, day=None, city=None)],
    )
    clustered_df = shipments_cluster_city_date(spark, tmp_path, workspace)
    rows = collect_rows(clustered_df)
    assert_rows_equal(
        clustered_df.drop("file_no"), silver(tmp_path, clustered_df.columns[:-1])
    )
    assert_balanced_files(rows, 16)
    for column_index in (1, 2):
        ranges, values = get_min_max_by_file(rows, column_index), {
            row[column_index] for row in rows
        } - {None}
        assert fmean(
            sum(low <= value <= high for low, high in ranges) for value in values
        ) <= 0.5 * len(ranges)
    file_ranges_df = workspace.table("shipments/file_ranges").select(
        "min_source_city", "max_source_city"
    )
    assert_rows_equal(file_ranges_df, get_min_max_by_file(rows, 1))


def test_compaction_reports_fewer_files(spark, sample_tables, workspace):
    compacted_df = shipments_compact(spark, sample_tables, workspace)
    report = workspace.read_report("compaction")
    assert (
        report["before"]["files"]
        > report["after"]["files"]
        == len(compacted_df.inputFiles())
        == 1
    )


def test_clustered_file_count_depends_on_input_size_not_shuffle_partitions(
    spark, sample_tables, settings
):
    source_bytes = Path(sample_tables, "shipments.parquet").stat().st_size
    for partitions in ("8", "200"):
        settings({"spark.sql.shuffle.partitions": partitions})
        assert (
            len(
                shipments_cluster_by_id(
                    spark, sample_tables, source_bytes_per_file=source_bytes // 6 + 1
                ).inputFiles()
            )
            == 6
        )


@pytest.mark.parametrize(
    "store", [shipments_cluster_by_id, shipments_cluster_city_date]
)
def test_sort_bytes_per_task_are_bounded_regardless_of_compression(
    spark, tmp_path, settings, store
):
    # The long city name is synthetic: it compresses to almost nothing in Parquet but totals 20 MB in memory.
    city, bytes_per_task = "x" * 10_000, 500_000
    assert (
        append_source_file(
            tmp_path, "shipments", [make_shipment(n, city=city) for n in range(2000)]
        )
        .stat()
        .st_size
        < bytes_per_task
    )
    settings({SORT_BYTES_CONF_KEY: str(bytes_per_task)})
    clustered_df = store(spark, tmp_path)
    rows = collect_rows(clustered_df)
    assert (
        max(Counter(row[-1] for row in rows).values()) * len(city)
        < 1.25 * bytes_per_task
    )
    assert_rows_equal(
        clustered_df.drop("file_no"), silver(tmp_path, clustered_df.columns[:-1])
    )
    if store is shipments_cluster_by_id:
        assert all(
            prev_range[1] < next_range[0]
            for prev_range, next_range in pairwise(get_min_max_by_file(rows, 0))
        )


def test_table_detail_reports_metadata_without_writing_data(
    spark, sample_tables, workspace
):
    raw_df = read_source(spark, sample_tables, "shipments")
    detail = table_detail_report(spark, sample_tables, workspace).first()
    assert (detail.row_count, detail.file_count) == (
        raw_df.count(),
        1,
    ) and detail.location.endswith("shipments.parquet")
    assert not list(Path(workspace.root.removeprefix("file:")).rglob("part-*"))

    workspace.publish(raw_df, "by_mode", partition_by=["payment_mode"])
    detail = table_detail_report(
        spark, "no source needed", workspace, dataset="by_mode"
    ).first()
    files = list(
        Path(detail.location.removeprefix("file:")).glob("payment_mode=*/part-*")
    )
    assert (detail.partition_columns, detail.row_count, detail.file_count) == (
        "payment_mode",
        raw_df.count(),
        len(files),
    )
    assert (
        detail.size_bytes == sum(file.stat().st_size for file in files)
        and "shipment_cost double" in detail.columns
    )

    workspace.publish(raw_df, "by_id")
    cluster(VersionedTable.named(workspace, "by_id"), ["shipment_id"])
    detail = table_detail_report(
        spark, "no source needed", workspace, dataset="by_id"
    ).first()
    assert (detail.clustering_columns, detail.file_count) == ("shipment_id", 1)


def test_deduplication_keeps_one_source_row_per_order(spark, awkward_tables, workspace):
    raw_rows = collect_rows(
        run_duckdb_query(
            awkward_tables,
            "SELECT * REPLACE (upper(vehicle_type) AS vehicle_type) FROM shipments",
        )
    )
    deduplicated_rows = collect_rows(
        shipments_one_per_order(spark, awkward_tables, workspace)
    )
    assert {repr(row[:-1]) for row in deduplicated_rows} <= set(map(repr, raw_rows))
    assert {row[1]: row[-1] for row in deduplicated_rows} == Counter(
        row[1] for row in raw_rows
    )
    assert workspace.read_report("one_per_order") == {
        "rows_before": len(raw_rows),
        "rows_after": len(deduplicated_rows),
    }


def test_approx_quartiles_are_within_rank_error_bound(spark, awkward_tables):
    estimates = collect_rows(shipments_approx_quartiles(spark, awkward_tables))
    assert len(estimates) == 6
    for column, percentile, count, estimate in estimates:
        query = f"SELECT {column} FROM shipments WHERE isfinite({column}) ORDER BY 1"
        values = [
            value for (value,) in collect_rows(run_duckdb_query(awkward_tables, query))
        ]
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert count == len(values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_cost_model_halves_baseline_error_on_holdout_set(
    spark, sample_tables, workspace
):
    predictions_df = fleet_cost_estimate(spark, sample_tables, workspace)
    holdout_rows = silver(
        sample_tables,
        predictions_df.columns[:-1],
        "shipment_cost > 0 AND shipment_date >= '2025-01-01'",
    )
    training_rows = silver(
        sample_tables,
        ["shipment_cost"],
        "shipment_cost > 0 AND shipment_date < '2025-01-01'",
    )
    assert_rows_equal(predictions_df.drop("predicted_cost"), holdout_rows)
    mean_cost = fmean(cost for (cost,) in training_rows)
    errors = {
        "model_error": fmean(
            abs(float(cost) - predicted)
            for *_, cost, predicted in collect_rows(predictions_df)
        ),
        "baseline_error": fmean(
            abs(float(cost) - mean_cost) for *_, cost in holdout_rows
        ),
    }
    assert errors["model_error"] <= errors["baseline_error"] / 2
    assert workspace.read_report("cost_model") == pytest.approx(errors)


def test_predictions_are_finite_and_have_no_target_leakage(spark, tmp_path):
    outlier_row = (3, *(None,) * 7, 1e300, 1.0, "25-01-01")
    same_feature_rows = [
        make_shipment(1, cost=1.0, day="25-01-01"),
        make_shipment(2, cost=9e9, day="26-01-01"),
    ]
    append_source_file(tmp_path, "shipments", [*same_feature_rows, outlier_row])
    assert_rows_equal(
        fleet_cost_estimate(spark, tmp_path).select("predicted_cost"), [(None,)] * 3
    )
    append_source_file(
        tmp_path,
        "shipments",
        [make_shipment(0, weight, weight**3) for weight in (1.0, 100.0)] * 20,
    )
    predictions = dict(
        collect_rows(
            fleet_cost_estimate(spark, tmp_path).select("shipment_id", "predicted_cost")
        )
    )
    assert predictions[1] == predictions[2] == pytest.approx(1000, rel=0.01)
    assert math.isfinite(predictions[3])
