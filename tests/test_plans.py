"""Query plan tests for report scalability: pruned scans, few shuffles, and data reduction before a shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import explain_plan
from wharfline.operators.layout import SORT_BYTES_CONF_KEY, cluster_by_columns
from wharfline.plans.registry import all_jobs
from wharfline.sources.tables import read_source


@pytest.fixture
def plan_of(spark, sample_tables, settings):
    """Return a function that gets a job's query plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: explain_plan(all_jobs()[name](spark, sample_tables))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_silver_report_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("fleet_top_delays")
    assert (
        "EqualTo(shipment_status,DELAYED)" in plan
        and "GreaterThan(shipment_weight_kg,0.0)" in plan
    )
    assert "cargo_type" not in plan and "order_id" not in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name", ["retail_customer_tiers", "retail_top_customers", "retail_orphan_invoices"]
)
def test_customer_aggregates_shuffle_each_table_once(plan_of, name):
    assert count_shuffles(plan_of(name)) == 2


@pytest.mark.parametrize(
    "name",
    [
        "staff_bonus_and_mask",
        "customer_null_policies",
        "branch_sales_recursive_scan",
        "people_lenient_json",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0 and not re.search("Python|Arrow", plan)


def test_xml_load_avoids_shuffles_and_pushes_down_path_filter(plan_of):
    plan = plan_of("books_xml_load")
    assert count_shuffles(plan) == 0 and "StringStartsWith(file_path,books" in plan


@pytest.mark.parametrize(
    "name", ["fleet_capacity_grid", "fleet_crew_peers", "retail_lapsed_customers"]
)
def test_jobs_avoid_cartesian_and_broadcast_joins(plan_of, name):
    assert not re.search("Cartesian|Broadcast", plan_of(name))


def test_multi_column_clustering_uses_one_shuffle(spark, sample_tables):
    shipments_df = read_source(spark, sample_tables, "shipments")
    clustered_df = cluster_by_columns(
        shipments_df, ["source_city", "shipment_cost", "shipment_id"], 27
    )
    assert count_shuffles(explain_plan(clustered_df)) == 1
    assert clustered_df.select(F.spark_partition_id()).distinct().count() == 27


@pytest.mark.parametrize(
    "value",
    ["text", "binary(text)", "array(text)", "map(id, text)", "struct(id, text)"],
)
def test_clustering_size_estimate_includes_variable_length_types(
    spark, settings, value
):
    settings({SORT_BYTES_CONF_KEY: "110000"})
    text_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    df = text_df.selectExpr("id", f"{value} AS `long.value`", "string(NULL) AS absent")
    assert cluster_by_columns(df, ["id"], 2).rdd.getNumPartitions() == 10
