"""Jobs that load purchases into tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.plans.purchases.reports import read_purchases
from wharfline.plans.registry import job
from wharfline.session import create_small_dataframe
from wharfline.sources.catalog import define_table, insert_into
from wharfline.sources.tables import SourceLike
from wharfline.versioned.batches import append_batches
from wharfline.versioned.table import VersionedTable
from wharfline.workspace import Workspace

BY_DAY_DATASET = "purchases/by_day"

AMOUNT_RULE_NAME = "positive_amount"
# Spark treats NaN as greater than any number, so it must be excluded explicitly.
POSITIVE_AMOUNT_CONDITION = "amt > 0 AND NOT isnan(amt)"


@job
def purchases_checked_insert(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Append quarterly batches to a table with a positive-amount check constraint, rejecting batches that violate it.

    Purchases with a null date form batch 0. Each rejection is logged with the violated constraint.
    """
    table = VersionedTable.named(
        workspace or Workspace.scratch(spark), "purchases/checked"
    )
    purchases = read_purchases(spark, source)
    table.create(purchases.schema, {AMOUNT_RULE_NAME: POSITIVE_AMOUNT_CONDITION})
    batch_results = [
        (
            batch.batch_no,
            batch.offered_rows,
            sum(batch.violations.values()),
            batch.accepted,
            batch.version.row_count,
        )
        for batch in append_batches(
            table, purchases, F.zeroifnull(F.quarter("txn_date"))
        )
    ]
    return create_small_dataframe(
        spark,
        batch_results,
        "batch_no int, offered_rows bigint, violating_rows bigint, accepted boolean, table_rows bigint",
    )


@job
def purchases_partition_by_day(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Load purchases into a table partitioned by day to enable partition pruning, and return daily row counts."""
    workspace = workspace or Workspace.scratch(spark)
    purchases = read_purchases(spark, source)
    table_name = workspace.table_name(BY_DAY_DATASET)
    define_table(
        spark,
        table_name,
        purchases.schema,
        path=workspace.path(BY_DAY_DATASET),
        partition_by=["txn_date"],
    )
    insert_into(purchases, table_name)
    return (
        workspace.table(BY_DAY_DATASET)
        .groupBy("txn_date")
        .agg(F.count("*").alias("row_count"))
    )


def read_purchases_between(
    workspace: Workspace, start_date: date, end_date: date
) -> DataFrame:
    """Read an inclusive date range from the `purchases_partition_by_day` table, scanning only matching partitions."""
    return workspace.table(BY_DAY_DATASET).filter(
        F.col("txn_date").between(start_date, end_date)
    )
