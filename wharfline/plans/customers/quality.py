"""Profile and cleanse customer data, in which IDs may be duplicated or null."""

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.dates import to_date_key
from wharfline.functions.rules import age_category
from wharfline.functions.text import build_full_name
from wharfline.operators.cleansing import (
    NullPolicy,
    compare_null_policies,
    deduplicate_by_key,
    with_constants,
    with_surrogate_key,
)
from wharfline.operators.profiling import (
    find_key_violations,
    profile_columns,
    profile_duplicates,
)
from wharfline.plans.defaults import RUN_DATE, RUN_USER
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike, read_source

NULL_POLICIES = MappingProxyType(
    {
        "any": NullPolicy("any"),
        "all": NullPolicy("all"),
        "any_key": NullPolicy("any", ("custid", "age")),
        "all_key": NullPolicy("all", ("custid", "age")),
        "at_least_2": NullPolicy(minimum=2),
    }
)

# Defaults for null values, and a mapping from legacy to current profession names.
FILL_VALUES = {"first_name": "N/A", "last_name": "N/A", "age": 0}
RENAMED_PROFESSIONS = {"Actor": "Film Actor", "Pilot": "Air Pilot"}

VOTING_AGE = 18

PROFESSION_AGES_SQL = """
    SELECT nvl(nullif(lower(trim(profession)), ''), 'unknown') AS profession, age_category(age) AS age_category,
           count(*) AS customer_count, min(age) AS youngest, max(age) AS oldest, avg(age) AS mean_age
    FROM {customers}
    GROUP BY 1, 2
"""


def read_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    return read_source(spark, source, "cust_master")


@job
def customer_column_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile each column: data type, null count, distinct count, range, mean and dispersion."""
    return profile_columns(read_customers(spark, source))


@job
def customer_duplicate_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count total rows, distinct rows, distinct IDs, duplicate IDs and rows with a null ID."""
    return profile_duplicates(read_customers(spark, source), "custid")


@job
def customer_key_violations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List null or duplicate IDs, distinguishing exact duplicates from conflicting records."""
    return find_key_violations(read_customers(spark, source), "custid")


@job
def customer_null_policies(
    spark: SparkSession,
    source: SourceLike,
    *,
    policies: Mapping[str, NullPolicy] = NULL_POLICIES
) -> DataFrame:
    """Compare null-handling policies by returning the rows that each would keep."""
    return compare_null_policies(read_customers(spark, source), policies)


@job
def customer_scrub(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Fill null names and ages, remap and lowercase professions, and rename abbreviated columns."""
    customers = read_customers(spark, source).withColumnsRenamed(
        {"fname": "first_name", "lname": "last_name"}
    )
    cleaned = customers.fillna(FILL_VALUES).replace(
        RENAMED_PROFESSIONS, subset="profession"
    )
    return cleaned.withColumn("profession", F.lower("profession"))


@job
def customer_dedup_priority(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Deduplicate by ID. The source has no timestamps, so the record with the highest age is treated as the latest."""
    return deduplicate_by_key(
        read_customers(spark, source), ["custid"], prefer_highest=["age"]
    )


@job
def customer_surrogate_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Add a surrogate key to each record, since the source ID is not unique."""
    return with_surrogate_key(read_customers(spark, source), "customer_sk")


@job
def customer_voter_view(
    spark: SparkSession,
    source: SourceLike,
    *,
    run_date: date = RUN_DATE,
    user: str = RUN_USER
) -> DataFrame:
    """Derive full name, voting eligibility, age category and audit columns.

    Registers the source as the temp view `shop_customers` and the age rule as the function `age_category` for ad hoc
    SQL queries.
    """
    read_customers(spark, source).createOrReplaceTempView("shop_customers")
    age_category.register(spark)
    voters = spark.table("shop_customers").select(
        "custid",
        build_full_name("fname", "lname").alias("fullname"),
        "age",
        F.when(F.col("age") >= VOTING_AGE, "yes").otherwise("no").alias("is_vote"),
        age_category("age").alias("age_category"),
        F.upper("profession").alias("profession"),
    )
    return with_constants(
        voters, data_dt=run_date, date_key=to_date_key(F.lit(run_date)), created_by=user
    )


@job
def customer_profession_ages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize customer demographics: record count and age statistics by profession and age category."""
    age_category.register(spark)
    return spark.sql(PROFESSION_AGES_SQL, customers=read_customers(spark, source))
