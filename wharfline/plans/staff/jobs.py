"""Validation and cleansing of staff records from the legacy and modern systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.numbers import DIGITS_PATTERN, parse_integer
from wharfline.functions.rules import (
    bonus_rate,
    masked_name,
    number_from_text,
    register_rules,
)
from wharfline.operators.cleansing import NullPolicy, deduplicate_by_key
from wharfline.operators.joins import join_to_lookup
from wharfline.operators.sets import overlap
from wharfline.plans.fleet.gold import HUB_COLUMN
from wharfline.plans.fleet.silver import normalize_hub_city, merge_staff, read_staff
from wharfline.plans.registry import job
from wharfline.session import run_concurrently
from wharfline.sources.tables import SourceLike, read_source
from wharfline.workspace import Workspace

# Null defaults and the vehicle class mapping used to cleanse staff records.
UNKNOWN_AGE = -1
UNKNOWN_VEHICLE = "UNKNOWN"
VEHICLE_CLASSES = {"truck": "LMV", "bike": "TwoWheeler"}

_ID_AND_ROLE_NULL_POLICY = NullPolicy("any", ("shipment_id", "role"))
_NAME_NULL_POLICY = NullPolicy("all", ("first_name", "last_name"))

SENIOR_STAFF_SQL = """
    WITH records AS (
        SELECT first_name, last_name, number_from_text(age) AS age, role, NULL AS hub_location FROM {legacy}
        UNION ALL
        SELECT first_name, last_name, number_from_text(age) AS age, role, hub_location FROM {modern}
    )
    SELECT first_name, last_name, initcap(hub_location) AS origin_hub_city, max(age) AS highest_age,
           bool_or(lower(role) <=> 'driver') AS drives, count(*) AS records
    FROM records
    WHERE nvl(first_name, last_name) IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING highest_age > :older_than
"""


@job
def staff_bad_values(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return raw records whose shipment ID or age is non-null but not all digits, for correction at the source."""

    def is_malformed(column_name: str) -> Column:
        return F.isnotnull(column_name) & ~F.col(column_name).rlike(DIGITS_PATTERN)

    raw_staff = merge_staff(*_read_staff_sources(spark, source))
    records = raw_staff.select(
        "data_source", "shipment_id", "first_name", "last_name", "age", "role"
    )
    return records.withColumns(
        {"bad_id": is_malformed("shipment_id"), "bad_age": is_malformed("age")}
    ).filter("bad_id OR bad_age")


@job
def staff_id_overlap(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish whether each raw shipment ID appears in the legacy system, the modern system or both."""
    workspace = workspace or Workspace.scratch(spark)
    id_counts = overlap(*_read_staff_sources(spark, source), ["shipment_id"]).filter(
        F.isnotnull("shipment_id")
    )
    found_in = F.when(F.col("right_rows") == 0, "legacy_only").when(
        F.col("left_rows") == 0, "modern_only"
    )
    labeled_ids = id_counts.select(
        "shipment_id", found_in.otherwise("both").alias("found_in")
    )
    return workspace.publish(labeled_ids, "audit/staff_id_overlap")


@job
def staff_migration_match(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each legacy staff member's records in both systems, using null-safe matching on name and role."""
    key_columns = ("first_name", "last_name", "role")
    counts = overlap(*_read_staff_sources(spark, source), key_columns).toDF(
        *key_columns, "legacy_rows", "modern_rows"
    )
    return counts.filter(F.col("legacy_rows") > 0)


@job
def staff_cleanse(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the complete, normalized and distinct staff records, plus a copy deduplicated by shipment ID.

    The `staff_cleansing` report records the row count after each step.
    """
    workspace = workspace or Workspace.scratch(spark)
    raw_staff = merge_staff(*_read_staff_sources(spark, source))
    is_complete = _ID_AND_ROLE_NULL_POLICY.keeps(raw_staff) & _NAME_NULL_POLICY.keeps(
        raw_staff
    )
    normalized = raw_staff.filter(is_complete).select(
        "shipment_id",
        F.col("first_name").alias("staff_first_name"),
        F.col("last_name").alias("staff_last_name"),
        F.lower("role").alias("role"),
        normalize_hub_city(),
        parse_integer(F.trim("age"), "int").alias("age"),
        "vehicle_type",
        "data_source",
    )
    with_defaults = normalized.fillna(
        {"age": UNKNOWN_AGE, "vehicle_type": UNKNOWN_VEHICLE}
    )
    cleansed = workspace.publish(
        with_defaults.replace(VEHICLE_CLASSES, subset="vehicle_type").distinct(),
        "staff/cleansed",
    )
    input_counts, distinct_count, shipment_count = run_concurrently(
        spark,
        [
            raw_staff.agg(
                F.count("*").alias("raw_rows"),
                F.count_if(is_complete).alias("complete_rows"),
            ).first,
            cleansed.count,
            lambda: workspace.publish(
                deduplicate_by_key(cleansed, ["shipment_id"]), "staff/one_per_shipment"
            ).count(),
        ],
    )
    workspace.report(
        "staff_cleansing",
        {
            **input_counts.asDict(),
            "distinct_rows": distinct_count,
            "shipments": shipment_count,
        },
    )
    return cleansed


@job
def staff_bonus_and_mask(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return staff records with masked names and bonus rates, and register both rules as SQL functions."""
    register_rules(spark, bonus_rate, masked_name)
    return read_staff(spark, source).select(
        "shipment_id",
        masked_name("staff_full_name").alias("masked_staff_name"),
        "role",
        "age",
        HUB_COLUMN,
        bonus_rate("role", "age").alias("projected_bonus"),
    )


@job
def staff_insurance_audit(
    spark: SparkSession, source: SourceLike, *, older_than: int = 50
) -> DataFrame:
    """Return staff with any recorded age above `older_than` and flag drivers, for the insurance audit."""
    register_rules(spark, number_from_text)
    legacy, modern = _read_staff_sources(spark, source)
    return spark.sql(
        SENIOR_STAFF_SQL, {"older_than": older_than}, legacy=legacy, modern=modern
    )


@job
def staff_hub_validation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check whether each staff hub exists in the city master, and count its distinct coordinates."""
    raw_hub_counts = (
        read_source(spark, source, "staff_modern").groupBy("hub_location").count()
    )
    hub_counts = raw_hub_counts.groupBy(normalize_hub_city()).agg(
        F.sum("count").alias("staff_rows")
    )
    by_city = read_source(spark, source, "city_master").groupBy(
        F.initcap("city_name").alias(HUB_COLUMN)
    )
    city_lookup = by_city.agg(
        F.count_distinct(F.struct("latitude", "longitude")).alias("positions")
    )
    return join_to_lookup(hub_counts, city_lookup, [HUB_COLUMN], "left").select(
        HUB_COLUMN,
        "staff_rows",
        F.isnotnull("positions").alias("is_listed"),
        F.zeroifnull("positions").alias("positions"),
    )


def _read_staff_sources(
    spark: SparkSession, source: SourceLike
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source, "staff_legacy"), read_source(
        spark, source, "staff_modern"
    )
