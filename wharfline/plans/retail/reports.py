"""Sales reports for mall management and marketing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharfline.functions.money import total
from wharfline.functions.rules import revenue_tier
from wharfline.operators.aggregates import sum_over_join
from wharfline.operators.quality import holds
from wharfline.operators.windows import add_global_row_number
from wharfline.plans.registry import job
from wharfline.plans.retail.datasets import (
    age_group,
    read_customers,
    read_invoices,
    revenue,
    aggregate_sales,
)
from wharfline.sources.tables import SourceLike


@job
def retail_clothing_monthly(
    spark: SparkSession, source: SourceLike, *, category: str = "Clothing"
) -> DataFrame:
    """Sum one category's revenue, quantity and price by calendar month to show seasonality."""
    category_invoices = read_invoices(spark, source).filter(
        F.lower("category") == category.lower()
    )
    return category_invoices.groupBy(F.month("invoice_date").alias("month")).agg(
        total(revenue()).alias("revenue"),
        F.sum("quantity").alias("total_quantity"),
        total("price").alias("total_price"),
    )


@job
def retail_top_customers(
    spark: SparkSession, source: SourceLike, *, limit: int = 5
) -> DataFrame:
    """Return the top customers by revenue, breaking ties by ascending customer ID."""
    customer_totals = aggregate_sales(
        spark,
        source,
        invoice=["customer_id"],
        total_revenue=total(revenue()),
        total_price=total("price"),
        total_quantity=F.sum("quantity"),
    )
    return customer_totals.orderBy(
        F.desc_nulls_last("total_revenue"), "customer_id"
    ).limit(limit)


@job
def retail_customer_tiers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign a high, mid or low revenue tier to each customer with at least one purchase."""
    customer_totals = aggregate_sales(
        spark, source, invoice=["customer_id"], total_revenue=total(revenue())
    )
    return customer_totals.withColumn("revenue_category", revenue_tier("total_revenue"))


@job
def retail_spend_by_gender(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute average unit price, average transaction value, revenue and transaction count by gender."""
    gender_totals = aggregate_sales(
        spark,
        source,
        customer=["gender"],
        total_price=total("price"),
        prices=F.count("price"),
        total_revenue=total(revenue()),
        revenues=F.count(revenue()),
        transaction_count=F.count("*"),
    )
    return gender_totals.selectExpr(
        "gender",
        "try_divide(double(total_price), prices) AS avg_price",
        "try_divide(double(total_revenue), revenues) AS avg_transaction_value",
        "total_revenue",
        "transaction_count",
    )


@job
def retail_payment_by_category(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count transactions by category and payment method, and flag each category's most popular methods."""
    counts = aggregate_sales(
        spark,
        source,
        invoice=["category"],
        customer=["payment_method"],
        transaction_count=F.count("*"),
    )
    # After aggregation, each window partition has one row per payment method, regardless of invoice volume.
    max_count = F.max("transaction_count").over(Window.partitionBy("category"))
    return counts.withColumn("is_most_popular", F.col("transaction_count") == max_count)


@job
def retail_orphan_invoices(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count transactions for each customer ID with no match in the customer table, including null IDs."""
    counts = (
        read_invoices(spark, source)
        .groupBy("customer_id")
        .agg(F.count("*").alias("transaction_count"))
    )
    return counts.join(_distinct_customer_ids(spark, source), "customer_id", "anti")


@job
def retail_age_segments(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum revenue by age group and flag the groups with the highest revenue."""
    segments = aggregate_sales(
        spark, source, customer=[age_group()], revenue=total(revenue())
    )
    # The unpartitioned window is safe because there is only one row per age group.
    return segments.withColumn(
        "is_best",
        holds(F.col("revenue") == F.max("revenue").over(Window.partitionBy())),
    )


@job
def retail_lapsed_customers(
    spark: SparkSession, source: SourceLike, *, after_days: int = 90
) -> DataFrame:
    """Return win-back candidates: customers inactive for more than `after_days` as of the dataset's latest invoice."""
    invoices = read_invoices(spark, source)
    max_invoice_date = F.max("invoice_date").alias("latest_invoice_date")
    last_purchases = invoices.groupBy("customer_id").agg(max_invoice_date)
    as_of_date = invoices.agg(max_invoice_date).scalar()
    recency = last_purchases.withColumn(
        "days_inactive", F.date_diff(as_of_date, "latest_invoice_date")
    )
    lapsed_customers = recency.filter(F.col("days_inactive") > after_days)
    return lapsed_customers.join(_distinct_customer_ids(spark, source), "customer_id")


@job
def retail_gender_by_category(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count transactions by category and gender, numbering the rows by category, descending count and gender."""
    counts = aggregate_sales(
        spark,
        source,
        invoice=["category"],
        customer=["gender"],
        transaction_count=F.count("*"),
    )
    numbered = add_global_row_number(
        counts,
        {"category": F.asc, "transaction_count": F.desc, "gender": F.asc},
        "position",
    )
    return numbered.withColumn("position", F.col("position").cast("int"))


@job
def retail_year_revenue(
    spark: SparkSession, source: SourceLike, *, year: int = 2022
) -> DataFrame:
    """Sum revenue from known customers for the given year."""
    year_invoices = read_invoices(spark, source).filter(F.year("invoice_date") == year)
    sales = sum_over_join(
        year_invoices,
        read_customers(spark, source),
        "customer_id",
        {"total_revenue": total(revenue())},
    )
    return sales.select(F.lit(year).alias("year"), "total_revenue")


def _distinct_customer_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return distinct customer IDs. Joins to per-customer aggregates avoid skew and reuse both sides' partitioning."""
    return read_customers(spark, source).select("customer_id").distinct()
