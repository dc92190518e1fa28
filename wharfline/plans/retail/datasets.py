"""Typed retail tables and curated datasets for analysts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.dates import parse_date
from wharfline.functions.money import MONEY_TOTAL_TYPE, total
from wharfline.functions.rules import shopper_age_group
from wharfline.operators.aggregates import sum_over_join
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike, read_source
from wharfline.workspace import Workspace

INVOICE_DATE_PATTERN = "dd-MM-yyyy"


def read_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    return read_source(spark, source, "retail_customers")


def read_invoices(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read invoices and parse `invoice_date`. Unparseable dates become null."""
    invoices = read_source(spark, source, "retail_invoices")
    return invoices.withColumn(
        "invoice_date", parse_date("invoice_date", INVOICE_DATE_PATTERN)
    )


def revenue() -> Column:
    """Compute an invoice's exact revenue, which is negative for returned items."""
    return F.col("price") * F.col("quantity")


def age_group() -> Column:
    return shopper_age_group("age").alias("age_group")


def aggregate_sales(
    spark: SparkSession,
    source: SourceLike,
    *,
    invoice: Sequence[Column | str] = (),
    customer: Sequence[Column | str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate additive measures over known customers' invoices, grouped by invoice and customer attributes.

    As in an inner join, an invoice is counted once per matching customer row.
    """
    invoices = read_invoices(spark, source)
    customers = read_customers(spark, source)
    return sum_over_join(
        invoices,
        customers,
        "customer_id",
        measures,
        fact_groups=invoice,
        dimension_groups=customer,
    )


@job
def retail_load(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Register the typed retail tables as temp views `mall_customers` and `mall_invoices`, and return the invoices.

    Each view gets a report of the same name with its schema and first five rows.
    """
    workspace = workspace or Workspace.scratch(spark)
    invoices = read_invoices(spark, source)
    for view_name, df in {
        "mall_customers": read_customers(spark, source),
        "mall_invoices": invoices,
    }.items():
        df.createOrReplaceTempView(view_name)
        workspace.report(
            view_name, {"schema": df.schema.simpleString(), "first_rows": df.take(5)}
        )
    return invoices


@job
def retail_master_dataset(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Write known customers' invoices, enriched with customer attributes, revenue and calendar columns."""
    workspace = workspace or Workspace.scratch(spark)
    invoices = read_invoices(spark, source).fillna(0, ["quantity", "price"])
    master = invoices.join(read_customers(spark, source), "customer_id").select(
        "invoice_no",
        "customer_id",
        "gender",
        "age",
        age_group(),
        "payment_method",
        "category",
        "shopping_mall",
        "quantity",
        "price",
        revenue().cast(MONEY_TOTAL_TYPE).alias("revenue"),
        "invoice_date",
        *_calendar_columns(),
    )
    return workspace.store(master, "retail/master")


@job
def retail_master_summary(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Write a revenue summary by age group, month and day of week."""
    workspace = workspace or Workspace.scratch(spark)
    sales = aggregate_sales(
        spark,
        source,
        invoice=_calendar_columns(),
        customer=[age_group()],
        total_revenue=total(revenue()),
    )
    summary = sales.select("age_group", "month", "day_of_week", "total_revenue").fillna(
        0, ["total_revenue"]
    )
    return workspace.store(summary, "retail/summary")


def _calendar_columns() -> list[Column]:
    """Return the invoice month and day-of-week columns (1 = Sunday)."""
    return [
        F.month("invoice_date").alias("month"),
        F.dayofweek("invoice_date").alias("day_of_week"),
    ]
