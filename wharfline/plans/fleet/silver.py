"""Raw-to-silver transforms shared by the batch pipeline, the streaming pipeline and the reports."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.dates import is_weekend, parse_date
from wharfline.functions.money import divide_money, money_from_double, multiply_money
from wharfline.functions.numbers import parse_cardinal
from wharfline.functions.text import join_non_null_names
from wharfline.operators.sets import union_by_name, union_with_source_label
from wharfline.plans.defaults import RUN_DATE
from wharfline.sources.tables import SourceLike, read_source

# Business constants for shipments.
DOMAIN = "Logistics"
DATE_PATTERNS = ("yy-MM-dd", "yyyy-MM-dd")
EXPEDITED_STATUSES = ("IN_TRANSIT", "DELIVERED")
HIGH_VALUE_THRESHOLD = 50000
TAX_RATE = Decimal("0.18")

SHIPMENT_FLAGS = ("is_weekend", "is_expedited", "is_high_value")

# Load timestamps are written to storage but dropped from job results.
LOAD_TIME_COLUMN = "load_dt"
INGESTION_TIME_COLUMN = "ingestion_timestamp"


def merge_staff(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    """Union the raw rows from both staff systems by column name, adding `data_source` as the last column."""
    merged = union_with_source_label(
        {"system1": legacy, "system2": modern}, "data_source"
    )
    return merged.select(*merged.columns[1:], "data_source")


def standardise_staff(staff: DataFrame) -> DataFrame:
    """Parse ids and ages from digits or words, normalize role and hub casing, and build full names. Keeps all rows."""

    def to_integer(column_name: str, data_type: str) -> Column:
        return (
            F.col(column_name)
            if dict(staff.dtypes)[column_name] == data_type
            else parse_cardinal(column_name, data_type).alias(column_name)
        )

    return staff.select(
        to_integer("shipment_id", "bigint"),
        join_non_null_names("first_name", "last_name").alias("staff_full_name"),
        to_integer("age", "int"),
        F.lower("role").alias("role"),
        normalize_hub_city(),
        "vehicle_type",
        F.current_timestamp().alias(LOAD_TIME_COLUMN),
    )


def normalize_hub_city() -> Column:
    """Convert the raw hub location to title case to match the silver city lookup."""
    return F.initcap("hub_location").alias("origin_hub_city")


def scrub_cities(cities: DataFrame) -> DataFrame:
    """Return deduplicated cities and coordinates, with names in title case."""
    return cities.select(
        F.initcap("city_name").alias("city_name"),
        F.initcap("country").alias("country"),
        "latitude",
        "longitude",
    ).distinct()


def filter_valid_weight(shipments: DataFrame) -> DataFrame:
    """Keep shipments with a finite, positive weight. Both predicates are pushed down to the scan."""
    weight = F.col("shipment_weight_kg")
    return shipments.filter((weight > 0) & (weight < float("inf")))


def parse_shipment_date() -> Column:
    """Parse the raw shipment date, returning null if it is invalid."""
    return parse_date("shipment_date", *DATE_PATTERNS)


def enrich_shipments(shipments: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Cast cost and date, then add routes, calendar fields, flags, unit cost and tax. Keeps all rows."""
    typed_df = shipments.withColumns(
        {
            "shipment_cost": money_from_double("shipment_cost"),
            "shipment_date": parse_shipment_date(),
        }
    )
    cost = F.col("shipment_cost")
    shipment_date = F.col("shipment_date")
    route_columns = ("source_city", "destination_city")
    return typed_df.withColumns(
        {
            "domain": F.lit(DOMAIN),
            "route_segment": F.concat_ws("-", *route_columns),
            "route_lane": F.concat_ws("->", *route_columns),
            "vehicle_identifier": F.concat_ws("_", "vehicle_type", "shipment_id"),
            "shipment_year": F.year(shipment_date),
            "shipment_month": F.month(shipment_date),
            "ship_day": F.day(shipment_date),
            "is_weekend": is_weekend(shipment_date),
            "is_expedited": F.col("shipment_status").isin(*EXPEDITED_STATUSES),
            "is_high_value": cost > HIGH_VALUE_THRESHOLD,
            "cost_per_kg": divide_money(cost, "shipment_weight_kg"),
            "tax_amount": multiply_money(cost, TAX_RATE),
            "days_since_shipment": F.date_diff(F.lit(run_date), shipment_date),
            "order_prefix": F.substring("order_id", 1, 3),
            "order_sequence": F.substring("order_id", 4, 10),
            INGESTION_TIME_COLUMN: F.current_timestamp(),
        }
    )


def drop_load_timestamps(df: DataFrame) -> DataFrame:
    return df.drop(LOAD_TIME_COLUMN, INGESTION_TIME_COLUMN)


def read_staff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute silver staff directly from the source. Modern ids are already numeric and are never cast to string."""
    legacy = read_source(spark, source, "staff_legacy").withColumn(
        "shipment_id", parse_cardinal("shipment_id")
    )
    return standardise_staff(
        union_by_name([legacy, read_source(spark, source, "staff_modern")])
    )


def read_shipments(
    spark: SparkSession, source: SourceLike, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute silver shipments directly from the source. Spark prunes any columns the caller does not use."""
    return enrich_shipments(
        filter_valid_weight(read_source(spark, source, "shipments")), run_date
    )
