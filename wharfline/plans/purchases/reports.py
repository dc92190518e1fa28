"""Customer purchase reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.dates import parse_date
from wharfline.functions.money import MONEY_TOTAL_TYPE, money_from_float, total
from wharfline.operators.joins import with_partner
from wharfline.operators.profiling import estimate_distinct
from wharfline.operators.skew import scan_position_salt
from wharfline.operators.windows import (
    First,
    Last,
    LagLead,
    RowNumber,
    RunningSum,
    with_window_functions,
)
from wharfline.plans.registry import job
from wharfline.session import run_concurrently
from wharfline.sources.tables import SourceLike, read_source
from wharfline.storage import materialize
from wharfline.workspace import Workspace

PURCHASE_DATE_PATTERN = "MM-dd-yyyy"
PAYMENT_METHODS = ("cash", "credit", "voucher")

_HISTORY_WINDOW_FUNCTIONS = {
    "previous_amt": LagLead("amt", -1),
    "next_amt": LagLead("amt", 1),
    "second_previous_amt": LagLead("amt", -2, default=0),
    "second_next_amt": LagLead("amt", 2, default=0),
    "first_amt": First("amt"),
    "last_amt": Last("amt"),
    "running_total": RunningSum("amt"),
}


def read_purchases(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read purchases and parse their date into `txn_date`. Unparseable dates become null."""
    return read_source(spark, source, "purchases").withColumn(
        "txn_date", parse_date("txndt", PURCHASE_DATE_PATTERN)
    )


def read_known_customer_purchases(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read purchases that match the customer master, with amounts converted to decimals."""
    matched_purchases = with_partner(
        read_purchases(spark, source),
        read_source(spark, source, "cust_master"),
        ["custid"],
    )
    return matched_purchases.withColumn("amt", money_from_float("amt"))


def build_purchase_history(materialized_purchases: DataFrame) -> DataFrame:
    """Add per-customer row numbers, lag/lead and first/last amounts, and running totals in date order."""
    history = with_window_functions(
        materialized_purchases,
        ["custid"],
        {"txn_date": F.asc},
        {"purchase_no": RowNumber(), **_HISTORY_WINDOW_FUNCTIONS},
        tiebreak={"txnid": F.asc, "amt": F.asc},
        salt=scan_position_salt(),
    )
    typed_history = history.withColumn(
        "running_total", F.col("running_total").cast(MONEY_TOTAL_TYPE)
    )
    return typed_history.select(
        "custid", "purchase_no", "txnid", "txn_date", "amt", *_HISTORY_WINDOW_FUNCTIONS
    )


def monthly_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases by year and month."""
    period_columns = (
        F.year("txn_date").alias("year"),
        F.month("txn_date").alias("month"),
    )
    return purchases.groupBy(*period_columns).agg(F.count("*").alias("purchase_count"))


@job
def purchases_customer_trail(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Return each customer's purchase history. Purchases on the same date share a running total.

    Also publishes the monthly counts as `purchases/monthly_counts`.
    """
    workspace = workspace or Workspace.scratch(spark)
    purchases = materialize(
        read_known_customer_purchases(spark, source).select(
            "custid", "txnid", "txn_date", "amt"
        )
    )
    history, _ = run_concurrently(
        spark,
        [
            lambda: build_purchase_history(purchases),
            lambda: workspace.publish(
                monthly_counts(purchases), "purchases/monthly_counts"
            ),
        ],
    )
    return history


@job
def purchases_monthly_counts(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish purchase counts for known customers by year and month."""
    workspace = workspace or Workspace.scratch(spark)
    return workspace.publish(
        monthly_counts(read_known_customer_purchases(spark, source)),
        "purchases/monthly_counts",
    )


@job
def purchases_payment_pivot(
    spark: SparkSession, source: SourceLike, *, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Sum known customers' spending by state and city, pivoted on payment method."""
    by_location = read_known_customer_purchases(spark, source).groupBy("state", "city")
    return by_location.pivot("spendby", list(methods)).agg(total("amt"))


@job
def purchases_approx_distinct(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate each column's cardinality in a single pass, to help choose candidate keys and partition columns."""
    return estimate_distinct(read_source(spark, source, "purchases"))
