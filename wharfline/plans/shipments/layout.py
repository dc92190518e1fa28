"""Shipment compaction and clustering to reduce the number of files that queries scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.layout import cluster_by_columns, file_number, file_ranges
from wharfline.operators.skew import scan_position_salt
from wharfline.plans.fleet.silver import (
    enrich_shipments,
    read_shipments,
    parse_shipment_date,
    filter_valid_weight,
)
from wharfline.plans.registry import job
from wharfline.sources.catalog import describe_table, file_statistics
from wharfline.sources.tables import SourceLike, ensure_source_registered, read_source
from wharfline.versioned.batches import append_batches
from wharfline.versioned.table import Version, VersionedTable
from wharfline.versioned.upkeep import (
    TARGET_FILE_BYTES,
    cluster,
    compact,
    target_file_count,
)
from wharfline.workspace import Workspace


@job
def shipments_compact(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append all shipments in one batch per calendar quarter, then compact the small files.

    The `compaction` report records the file count and size in bytes before and after compaction.
    """
    workspace = workspace or Workspace.scratch(spark)
    shipments = read_source(spark, source, "shipments")
    table = VersionedTable.named(workspace, "shipments/compacted")
    table.create(shipments.schema)
    append_batches(table, shipments, F.zeroifnull(F.quarter(parse_shipment_date())))
    loaded_version = table.latest()
    compacted_version = compact(table, target_bytes)
    workspace.report(
        "compaction",
        {
            "before": _storage_stats(table, loaded_version),
            "after": _storage_stats(table, compacted_version),
        },
    )
    return table.read()


@job
def shipments_cluster_city_date(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    columns: Sequence[str] = ("source_city", "shipment_date"),
    min_files: int = 16,
) -> DataFrame:
    """Write silver shipments and cluster them to enable data skipping for filters on city, date or both.

    Each file's value ranges are published as `shipments/file_ranges`.
    """
    workspace = workspace or Workspace.scratch(spark)
    table = VersionedTable.named(workspace, "shipments/by_city_and_date")
    table.overwrite(read_shipments(spark, source))
    cluster(table, columns, min_files)
    stored_shipments = table.read()
    workspace.publish(file_ranges(stored_shipments, columns), "shipments/file_ranges")
    return stored_shipments.select(
        "shipment_id",
        "source_city",
        "shipment_date",
        "shipment_cost",
        file_number().alias("file_no"),
    )


@job
def shipments_cluster_by_id(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    min_files: int = 4,
    source_bytes_per_file: int = TARGET_FILE_BYTES // 2,
) -> DataFrame:
    """Cluster silver shipments into files with disjoint ID ranges, for fast lookups without partition directories.

    The file count is based on the size of the source, whose rows are about half the size of silver rows. More files
    are written if a single task could not sort a file's rows in memory; see `cluster_by_columns`.
    """
    table = VersionedTable.named(
        workspace or Workspace.scratch(spark), "shipments/by_id"
    )
    raw_shipments = read_source(spark, source, "shipments")
    cluster_columns = ["shipment_id"]
    num_files = target_file_count(
        file_statistics(raw_shipments).first().size_bytes,
        source_bytes_per_file,
        min_files,
    )
    # Add the silver columns after the shuffle to halve the shuffle size.
    clustered_shipments = cluster_by_columns(
        filter_valid_weight(raw_shipments),
        cluster_columns,
        num_files,
        scan_position_salt(),
    )
    table.overwrite(enrich_shipments(clustered_shipments), cluster_by=cluster_columns)
    stored_shipments = table.read()
    return stored_shipments.select(
        "shipment_id",
        "order_id",
        "shipment_date",
        "shipment_cost",
        file_number().alias("file_no"),
    )


@job
def table_detail_report(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    dataset: str = "",
) -> DataFrame:
    """Describe the schema, layout and size of a workspace dataset, or of the source shipments by default.

    The table is inspected in place. No data is written, and only the footers of Parquet files are read.
    """
    workspace = workspace or Workspace.scratch(spark)
    if not dataset:
        table_name = ensure_source_registered(
            spark, source, "shipments", workspace.table_name("source/shipments")
        )
        return describe_table(read_source(spark, source, "shipments"), table_name)
    return describe_table(workspace.table(dataset), workspace.table_name(dataset))


def _storage_stats(table: VersionedTable, version: Version) -> dict[str, int]:
    return {"files": len(table.files(version)), "bytes": table.size_bytes(version)}
