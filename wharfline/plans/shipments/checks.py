"""Initial data quality checks for raw shipment records."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.money import money_from_double
from wharfline.functions.numbers import nullify_non_finite
from wharfline.operators.cleansing import deduplicate_by_key
from wharfline.operators.profiling import estimate_quantiles
from wharfline.operators.quality import count_expectations
from wharfline.plans.fleet.silver import parse_shipment_date
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike, read_source
from wharfline.workspace import Workspace

STATUSES = ("BOOKED", "IN_TRANSIT", "DELAYED", "DELIVERED", "RETURNED", "CANCELLED")


@job
def shipments_quality_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count raw records that pass and fail each rule, to show what the silver layer will drop or leave null."""
    rules = {
        "has_id": F.isnotnull("shipment_id"),
        "has_route": F.isnotnull("source_city") & F.isnotnull("destination_city"),
        "whole_order_id": F.col("order_id").rlike(r"\AORD[0-9]+\z"),
        "known_status": F.col("shipment_status").isin(*STATUSES),
        "real_weight": nullify_non_finite("shipment_weight_kg") > 0,
        "positive_cost": money_from_double("shipment_cost") > 0,
        "readable_date": parse_shipment_date().isNotNull(),
    }
    return count_expectations(read_source(spark, source, "shipments"), rules)


@job
def shipments_approx_quartiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the quartiles of weight and cost in one pass, without sorting the table."""
    return estimate_quantiles(
        read_source(spark, source, "shipments"), ["shipment_weight_kg", "shipment_cost"]
    )


@job
def shipments_one_per_order(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish shipments deduplicated to one source row per order, so `order_id` can serve as a primary key.

    The `one_per_order` report records row counts before and after deduplication.
    """
    workspace = workspace or Workspace.scratch(spark)
    orders = deduplicate_by_key(
        read_source(spark, source, "shipments"), ["order_id"], count_as="source_rows"
    )
    observation = Observation()
    observed_orders = orders.withColumn(
        "vehicle_type", F.upper("vehicle_type")
    ).observe(
        observation,
        F.coalesce(F.sum("source_rows"), F.lit(0)).alias("rows_before"),
        F.count("*").alias("rows_after"),
    )
    published_orders = workspace.publish(observed_orders, "shipments/one_per_order")
    workspace.report("one_per_order", observation.get)
    return published_orders
