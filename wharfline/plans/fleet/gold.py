"""Silver-to-gold transformations. Gold tables are widely shared, so none contains a person's full name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfline.functions.money import total
from wharfline.functions.numbers import nullify_non_finite
from wharfline.functions.rules import masked_name
from wharfline.operators.aggregates import compute_subtotals, top_ranked
from wharfline.operators.joins import join_to_lookup
from wharfline.operators.windows import LagLead, with_window_functions
from wharfline.plans.fleet.silver import INGESTION_TIME_COLUMN
from wharfline.storage import materialize

HUB_COLUMN = "origin_hub_city"
# There is no staff ID, so name and hub form the composite key.
STAFF_KEY = ("staff_full_name", HUB_COLUMN)

_CORE_FACTS = (
    "shipment_cost",
    "shipment_year",
    "shipment_month",
    "route_segment",
    "cost_per_kg",
    "tax_amount",
)
_WIDE_FLAGS = ("is_expedited", "is_weekend", "is_high_value")
_WIDE_FACTS = (*_WIDE_FLAGS, "order_prefix", "order_sequence", "ship_day", "route_lane")


def drivers(staff: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the assignments of drivers with a non-null name."""
    named_drivers = staff.filter(
        (F.col("role") == "driver") & F.isnotnull("staff_full_name")
    )
    return named_drivers.select(*STAFF_KEY, "shipment_id", *extra_columns)


def join_staff_locations(staff: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join staff to hub coordinates, producing one row per matching location in `cities`."""
    return join_to_lookup(
        staff,
        cities.select(F.col("city_name").alias(HUB_COLUMN), "latitude", "longitude"),
        [HUB_COLUMN],
    )


def build_assignments(staff: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join staff to shipments on `shipment_id` and select the columns that the gold tables need."""
    joined = staff.join(shipments, "shipment_id")
    return joined.select(
        "shipment_id",
        *STAFF_KEY,
        "role",
        "shipment_date",
        *_CORE_FACTS,
        *_WIDE_FACTS,
        INGESTION_TIME_COLUMN,
    )


def core(assignments: DataFrame) -> DataFrame:
    """Build the core table of assignments and their costs, with staff names masked."""
    return _select_masked_columns(assignments, *_CORE_FACTS)


def wide(assignments: DataFrame, cities: DataFrame) -> DataFrame:
    """Denormalize the core rows of known hubs with coordinates and all reporting columns, so reports need no joins."""
    return _select_masked_columns(
        join_staff_locations(assignments, cities),
        *_CORE_FACTS,
        "latitude",
        "longitude",
        *_WIDE_FACTS,
    )


def top_three(core_rows: DataFrame) -> DataFrame:
    """Return the core rows with the three highest costs per hub, including ties."""
    return top_ranked(core_rows, [HUB_COLUMN], "shipment_cost", 3, "cost_rank")


def hub_costs(core_rows: DataFrame) -> DataFrame:
    """Sum the cost of the core rows per hub, with a grand total."""
    totals = compute_subtotals(
        core_rows, [HUB_COLUMN], {"total_cost": total("shipment_cost")}
    )
    return totals.select(
        HUB_COLUMN, (F.col("level") > 0).alias("is_total"), "total_cost"
    )


def driver_gaps(staff: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each driver's distinct dated trips, with the number of days since their previous trip.

    Both sides are deduplicated before the join to avoid fan-out.
    """
    shipment_dates = (
        shipments.select("shipment_id", "shipment_date").dropna().distinct()
    )
    return _compute_trip_gaps(
        drivers(staff).distinct().join(shipment_dates, "shipment_id")
    )


def compute_assignment_gaps(assignments: DataFrame) -> DataFrame:
    """Compute the same result as `driver_gaps` from already joined staff and shipments."""
    return _compute_trip_gaps(
        drivers(assignments, "shipment_date").dropna(subset="shipment_date").distinct()
    )


def seasonal_growth(shipments: DataFrame) -> DataFrame:
    """Compute monthly and yearly shipment count and cost with year-over-year growth, flagging each year's peak months."""
    aggregates = {"shipment_count": F.count("*"), "total_cost": total("shipment_cost")}
    periods = compute_subtotals(
        shipments.dropna(subset="shipment_year"),
        ["shipment_year", "shipment_month"],
        aggregates,
    )
    # The windows run over aggregated data, one row per month, regardless of shipment volume.
    previous_year_window = (
        Window.partitionBy("shipment_month")
        .orderBy("shipment_year")
        .rangeBetween(-1, -1)
    )
    monthly_count = F.when(F.col("level") == 0, F.col("shipment_count"))

    def compute_yoy_growth(metric: str) -> Column:
        previous = F.first(metric).over(previous_year_window)
        return F.when(
            previous > 0,
            (F.col(metric) - previous).cast("double") / previous.cast("double"),
        )

    return periods.dropna(subset="shipment_year").select(
        *periods.columns[1:],
        compute_yoy_growth("shipment_count").alias("count_growth"),
        compute_yoy_growth("total_cost").alias("cost_growth"),
        monthly_count.eqNullSafe(
            F.max(monthly_count).over(Window.partitionBy("shipment_year"))
        ).alias("is_peak"),
    )


def city_statistics(shipments: DataFrame) -> DataFrame:
    """Compute total cost, shipment count and mean weight per source city."""
    return shipments.groupBy("source_city").agg(
        total("shipment_cost").alias("total_cost"),
        F.count("shipment_id").alias("total_shipments"),
        F.avg(nullify_non_finite("shipment_weight_kg")).alias("avg_weight"),
    )


def _compute_trip_gaps(dated_trips: DataFrame) -> DataFrame:
    trips = with_window_functions(
        materialize(dated_trips),
        STAFF_KEY,
        {"shipment_date": F.asc, "shipment_id": F.asc},
        {"previous_date": LagLead("shipment_date", -1)},
    )
    return trips.select(
        masked_name("staff_full_name").alias("masked_staff_name"),
        HUB_COLUMN,
        "shipment_id",
        "shipment_date",
        F.date_diff("shipment_date", "previous_date").alias("days_since_previous"),
    )


def _select_masked_columns(assignments: DataFrame, *fact_columns: str) -> DataFrame:
    masked_staff_name = masked_name("staff_full_name").alias("masked_staff_name")
    return assignments.select(
        "shipment_id",
        masked_staff_name,
        "role",
        HUB_COLUMN,
        *fact_columns,
        INGESTION_TIME_COLUMN,
    )
