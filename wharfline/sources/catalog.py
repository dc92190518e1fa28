"""Databases, tables and views in the session catalog."""

import json
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharfline.functions.text import quoted
from wharfline.session import create_small_dataframe
from wharfline.sources.files import rebalance_for_write, read_files

_CLUSTERING_PROPERTY = "clustered_on"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist. Its managed tables are stored under `location`."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {_sql_string_literal(location)}",
        {"name": name},
    )


def write_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    *,
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Save a DataFrame as a Parquet table: external if `path` is given, otherwise managed.

    `partition_by` creates one directory per partition value. A failed overwrite loses the existing data, so prefer
    `Workspace.publish` for tables with downstream readers.
    """
    writer = rebalance_for_write(df, partition_by).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.saveAsTable(
        name,
        "parquet",
        mode,
        list(partition_by) or None,
        **({"path": path} if path else {}),
    )


def register_table_or_view(
    spark: SparkSession,
    name: str,
    schema: StructType,
    paths: Sequence[str],
    condition: str = "true",
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> None:
    """Register Parquet directories, filtered by a SQL condition, under a catalog name without modifying any data.

    A single unfiltered directory becomes an external table, so Spark knows its partitions and size. Anything else
    becomes a view. If one of a view's directories cannot be read, the existing registration is left unchanged.
    """
    if len(paths) != 1 or condition != "true":
        selects = [
            _build_select_sql(spark, schema, path, condition)
            for path in paths or [None]
        ]
        unregister_table_or_view(spark, name)
        spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(selects)}")
        return
    unregister_table_or_view(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {_sql_string_literal(paths[0])} "
        f"TBLPROPERTIES ({_CLUSTERING_PROPERTY} = {_sql_string_literal(', '.join(cluster_by))})",
        {"name": name},
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def unregister_table_or_view(spark: SparkSession, name: str) -> None:
    """Drop a view or external table from the catalog if it exists. Data files are not deleted."""
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table, whose rows would be lost with its name"
            )
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IDENTIFIER(:name)",
            {"name": name},
        )


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Create an external table over an existing Parquet directory, partitioned or not, without copying data."""
    spark.catalog.createTable(name, path, "parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    *,
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or replace an empty table with the given schema."""
    write_table(
        create_small_dataframe(spark, [], schema),
        name,
        path=path,
        partition_by=partition_by,
    )


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name rather than by position."""
    columns = df.sparkSession.catalog.listColumns(name)
    aligned_df = df.select(*(quoted(column.name) for column in columns))
    rebalance_for_write(
        aligned_df, [column.name for column in columns if column.isPartition]
    ).write.insertInto(name)


def create_file_view(
    spark: SparkSession,
    name: str,
    paths: str | Sequence[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options: Any,
) -> None:
    """Create or replace a temporary view so that files can be queried in place with SQL."""
    read_files(spark, paths, file_format, schema, **options).createOrReplaceTempView(
        name
    )


def file_statistics(table_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return a stored table's row count, file count and size in bytes, in total or per partition."""
    per_file_df = table_df.groupBy(
        *group_by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return per_file_df.groupBy(*group_by).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count("*").alias("file_count"),
        F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_bytes"),
    )


def describe_table(table_df: DataFrame, name: str) -> DataFrame:
    """Return a one-row summary of a table's location, columns, partitioning, clustering and file statistics.

    `table_df` is the file scan backing the catalog entry `name`. Format and location are empty for views.
    """
    describe_df = table_df.sparkSession.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    metadata = json.loads(describe_df.first()[0])
    properties = {
        "table_name": metadata["table_name"],
        "format": metadata.get("provider", ""),
        "location": metadata.get("location", ""),
        "columns": ", ".join(
            f"{column} {data_type}" for column, data_type in table_df.dtypes
        ),
        "partition_columns": ", ".join(metadata.get("partition_columns", ())),
        "clustering_columns": metadata.get("table_properties", {}).get(
            _CLUSTERING_PROPERTY, ""
        ),
    }
    return file_statistics(table_df).select(
        *(F.lit(value).alias(key) for key, value in properties.items()), "*"
    )


def get_partition_pruning_stats(
    table_df: DataFrame, query_df: DataFrame
) -> dict[str, Any]:
    """Return a query's partition filters, the number of files left after pruning and the table's total file count."""
    plan = query_df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {query}", query=query_df
    ).first()[0]
    return {
        "partition_filters": re.findall(r"PartitionFilters: \[(.+)\]", plan),
        "files_read": count_files_to_scan(query_df),
        "files_in_table": count_files_to_scan(table_df),
    }


def count_files_to_scan(query_df: DataFrame) -> int:
    """Return Spark's `numFiles` scan metric for a single-table query. The query is planned but not executed."""
    execution = query_df._jdf.queryExecution()
    execution.toRdd()
    metric = execution.executedPlan().collectLeaves().head().metrics().get("numFiles")
    return metric.get().value() if metric.isDefined() else 0


def _build_select_sql(
    spark: SparkSession, schema: StructType, path: str | None, condition: str
) -> str:
    """Build a SELECT of the schema's columns from `path`, null-filling missing ones. With no path it yields no rows."""
    existing = spark.read.parquet(path).columns if path else []
    nulls = f"CAST(NULL AS STRUCT<{schema.toDDL()}>)"
    exprs = (
        (
            quoted(name)
            if name in existing
            else f"{nulls}.{quoted(name)} AS {quoted(name)}"
        )
        for name in schema.names
    )
    clauses = f"FROM parquet.{quoted(path)} WHERE {condition}" if path else "LIMIT 0"
    return f"SELECT {', '.join(exprs)} {clauses}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
