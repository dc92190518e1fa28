"""Fleet operations and finance reports, computed with the silver transforms without materializing the layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.money import format_money, total
from wharfline.functions.numbers import nullify_non_finite
from wharfline.operators.aggregates import compute_subtotals, top_ranked, get_top_rows
from wharfline.operators.joins import (
    join_to_lookup,
    count_co_occurrences,
    with_match_flag,
    cross_join_summaries,
    without_partner,
)
from wharfline.operators.sets import union_with_source_label
from wharfline.operators.skew import scan_position_salt
from wharfline.operators.windows import add_global_row_number
from wharfline.plans.fleet.gold import HUB_COLUMN, STAFF_KEY, drivers
from wharfline.plans.fleet.silver import normalize_hub_city, read_shipments, read_staff
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike, read_source
from wharfline.workspace import Workspace

LANE_PERFORMANCE_SQL = """
    SELECT source_city, destination_city, shipment_year,
           count(*) AS shipment_count,
           count_if(upper(shipment_status) IN ('DELAYED', 'RETURNED')) AS problem_count,
           problem_count / shipment_count AS problem_share,
           count_if(is_weekend) AS weekend_count,
           sum(shipment_cost) AS total_cost,
           sum(tax_amount) AS total_tax
    FROM {shipments}
    GROUP BY source_city, destination_city, shipment_year
"""


@job
def fleet_problem_shipments(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List delayed and returned shipments with formatted costs and high-value and weekend flags."""
    problem_shipments = read_shipments(spark, source).filter(
        F.col("shipment_status").isin("DELAYED", "RETURNED")
    )
    return problem_shipments.select(
        "shipment_id",
        "order_id",
        "shipment_status",
        F.upper("source_city").alias("source_city"),
        "shipment_date",
        "shipment_cost",
        format_money("shipment_cost").alias("formatted_cost"),
        "is_high_value",
        "is_weekend",
    )


@job
def fleet_top_delays(
    spark: SparkSession, source: SourceLike, *, limit: int = 10
) -> DataFrame:
    """List the most expensive delayed shipments for dispatch to prioritize."""
    detail_columns = ("shipment_id", "shipment_date", "route_lane")
    delayed = read_shipments(spark, source).filter(
        F.col("shipment_status") == "DELAYED"
    )
    sort_order = [
        F.desc_nulls_last("shipment_cost"),
        *map(F.asc_nulls_last, detail_columns),
    ]
    return get_top_rows(
        delayed.select(*detail_columns, "shipment_cost"), sort_order, limit
    )


@job
def fleet_dispatch_order(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign each shipment a global row number, ordered by highest cost and then by earliest date."""
    shipments = read_shipments(spark, source).select(
        "shipment_id", "shipment_date", "shipment_cost"
    )
    sort_order = {
        "shipment_cost": F.desc_nulls_last,
        "shipment_date": F.asc,
        "shipment_id": F.asc,
    }
    return add_global_row_number(
        shipments, sort_order, "position", salt=scan_position_salt()
    ).select("position", *shipments.columns)


@job
def fleet_hub_staffing(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each hub's staff records, distinct people and people over 50. Legacy staff have no hub."""
    people = (
        read_staff(spark, source)
        .groupBy(*STAFF_KEY)
        .agg(F.count("*").alias("records"), F.max("age").alias("age"))
    )
    return people.groupBy(HUB_COLUMN).agg(
        F.sum("records").alias("staff_count"),
        F.count("staff_full_name").alias("people"),
        F.count(F.when(F.col("age") > 50, F.col("staff_full_name"))).alias(
            "people_over_50"
        ),
    )


@job
def fleet_vehicle_load(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the shipment record count and total weight per vehicle type, grouped case-insensitively."""
    by_vehicle = read_source(spark, source, "shipments").groupBy(
        F.upper("vehicle_type").alias("vehicle_type")
    )
    return by_vehicle.agg(
        F.count("*").alias("shipment_count"),
        F.sum(nullify_non_finite("shipment_weight_kg")).alias("total_weight"),
    )


@job
def fleet_lane_performance(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each lane's yearly volume, delays and returns, weekend shipments, cost and tax for trend analysis."""
    lane_metrics = spark.sql(
        LANE_PERFORMANCE_SQL, shipments=read_shipments(spark, source)
    )
    return (workspace or Workspace.scratch(spark)).publish(
        lane_metrics, "gold/lane_performance"
    )


@job
def fleet_reconciliation(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Reconcile staff with shipments, returning assigned work (also published), idle staff and unassigned shipments.

    The full outer join is split into three joins because Spark can handle skewed keys in each of them,
    but not in a full outer join.
    """
    workspace = workspace or Workspace.scratch(spark)
    staff = read_staff(spark, source).select(
        "shipment_id", "staff_full_name", "role", HUB_COLUMN
    )
    shipments = read_shipments(spark, source).select(
        "shipment_id", "order_id", "shipment_cost"
    )
    assigned = workspace.publish(
        staff.join(shipments, "shipment_id"), "gold/assigned_work"
    )
    dfs_by_status = {
        "assigned": assigned,
        "idle_staff": without_partner(staff, assigned, ["shipment_id"]),
        "unassigned_shipment": without_partner(shipments, assigned, ["shipment_id"]),
    }
    return union_with_source_label(dfs_by_status, "match_status")


@job
def fleet_driver_activity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag whether each driver has at least one assignment that matches a known shipment."""
    assignments = drivers(read_staff(spark, source))
    flagged = with_match_flag(
        assignments, read_shipments(spark, source), ["shipment_id"], "has_shipment"
    )
    return flagged.groupBy(*STAFF_KEY).agg(
        F.bool_or("has_shipment").alias("has_shipment")
    )


@job
def fleet_crew_peers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find pairs of staff at each hub who worked on the same shipments and count their shared shipments."""
    staff_pairs = count_co_occurrences(
        read_staff(spark, source), [HUB_COLUMN], "shipment_id", "staff_full_name"
    )
    return staff_pairs.toDF(HUB_COLUMN, "name_a", "name_b", "shared_shipments")


@job
def fleet_capacity_grid(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count possible assignments (drivers times undelivered shipments) for each hub and source city.

    Both sides are aggregated before the cross join, so individual driver-shipment pairs are never generated.
    """
    driver_counts = (
        drivers(read_staff(spark, source))
        .groupBy(HUB_COLUMN)
        .agg(F.count_distinct("staff_full_name").alias("drivers"))
    )
    pending = read_shipments(spark, source).filter(
        F.upper("shipment_status") != "DELIVERED"
    )
    pending_counts = pending.groupBy("source_city").agg(
        F.count("*").alias("pending_shipments")
    )
    return cross_join_summaries(driver_counts, pending_counts).selectExpr(
        HUB_COLUMN,
        "source_city",
        "drivers",
        "pending_shipments",
        "drivers * pending_shipments AS possible_assignments",
    )


@job
def fleet_top_drivers_by_total(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    ranks: int = 3
) -> DataFrame:
    """Publish each hub's top drivers by total shipment cost, including ties."""
    workspace = workspace or Workspace.scratch(spark)
    assignments = drivers(read_staff(spark, source)).dropna().distinct()
    assignment_costs = join_to_lookup(
        assignments, _cost_per_shipment(spark, source), ["shipment_id"]
    ).dropna(subset=["cost"])
    totals = assignment_costs.groupBy(HUB_COLUMN, "staff_full_name").agg(
        total("cost").alias("total_cost")
    )
    return workspace.publish(
        top_ranked(totals, [HUB_COLUMN], "total_cost", ranks, "cost_rank"),
        "gold/top_drivers",
    )


@job
def fleet_cost_cube(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish shipment cost by hub and vehicle type (level 0), by hub (1), by vehicle type (2) and overall (3)."""
    workspace = workspace or Workspace.scratch(spark)
    staff = read_source(spark, source, "staff_modern").select(
        "shipment_id", normalize_hub_city(), "vehicle_type"
    )
    assignment_costs = join_to_lookup(
        staff, _cost_per_shipment(spark, source), ["shipment_id"]
    )
    cube = compute_subtotals(
        assignment_costs,
        [HUB_COLUMN, "vehicle_type"],
        {"total_cost": total("cost")},
        cube=True,
    )
    return workspace.publish(cube, "gold/cost_cube")


def _cost_per_shipment(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the total cost per shipment id. Pre-aggregating preserves the totals and avoids join fan-out."""
    return (
        read_shipments(spark, source)
        .groupBy("shipment_id")
        .agg(total("shipment_cost").alias("cost"))
    )
