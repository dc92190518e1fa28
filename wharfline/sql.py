"""Run Spark SQL queries using the source tables, versioned tables and business rules."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wharfline.functions.rules import register_rules
from wharfline.sources.tables import SourceLike, register_sources
from wharfline.versioned.table import VersionedTable


class TableState(NamedTuple):
    """A versioned table, or its path, `at` a version or timestamp. Defaults to the latest version."""

    table: VersionedTable | str
    at: int | datetime | None = None


def register_snapshots(
    spark: SparkSession, snapshots: Mapping[str, TableState | str]
) -> None:
    """Register snapshots of versioned tables as temp views. Later commits don't affect the views."""
    for name, snapshot in snapshots.items():
        table, as_of = TableState(snapshot) if isinstance(snapshot, str) else snapshot
        (VersionedTable(spark, table) if isinstance(table, str) else table).read_at(
            as_of
        ).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    source: SourceLike,
    *statements: str,
    versioned: Mapping[str, TableState | str] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL statements in order and return the result of the last.

    Statements can reference the source tables and all rules by name. `versioned` registers additional tables by path
    or snapshot. `parameters` binds named markers such as `:city`, so values are never interpolated into the SQL.
    """
    register_sources(spark, source)
    register_rules(spark)
    register_snapshots(spark, versioned or {})
    *_, result = (
        spark.sql(statement, dict(parameters or {})) for statement in statements
    )
    return result
