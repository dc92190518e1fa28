"""Maintenance for the fleet's published tables: recovering from a faulty job and finding reclaimable storage."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.sets import union_with_source_label
from wharfline.plans.defaults import COMMIT_TIMES, MAINTENANCE_TIME
from wharfline.plans.fleet import gold, silver
from wharfline.plans.fleet.layers import FleetLake
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike
from wharfline.versioned.batches import commit_pending_steps
from wharfline.versioned.changes import delete, restore, update
from wharfline.versioned.table import VersionedTable
from wharfline.versioned.upkeep import clone, file_usage
from wharfline.workspace import Workspace


@job
def fleet_gold_recovery(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    test_city: str = "New York",
) -> DataFrame:
    """Run a recovery drill: corrupt and restore the published `gold/core` table while QA updates a shallow clone.

    The simulated faulty job zeroes driver costs and deletes rows with a null hub; QA sets the costs for `test_city`
    to 1000. Returns the snapshots labelled `damaged`, `restored` (read by its catalog name) and `qa` (the clone).
    """
    lake = FleetLake(spark, source, workspace)
    lake.build("gold/core")
    core, qa_clone = (
        VersionedTable.named(lake.workspace, name) for name in ("gold/core", "qa/core")
    )
    published_version = core.latest()
    clone(core, qa_clone, shallow=True, refresh=True)
    update(core, "role = 'driver'", {"shipment_cost": "0"})
    damaged_version = delete(core, F.isnull(gold.HUB_COLUMN))
    update(qa_clone, F.col(gold.HUB_COLUMN) == test_city, {"shipment_cost": "1000"})
    restore(core, published_version.number)
    restored_df = spark.table(lake.workspace.table_name("gold/core"))
    snapshots = {
        "damaged": core.scan(damaged_version),
        "restored": restored_df,
        "qa": qa_clone.read(),
    }
    return silver.drop_load_timestamps(union_with_source_label(snapshots, "read_as"))


@job
def fleet_unneeded_files(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    table: str = "",
    retain_hours: int = 168,
    now: datetime = MAINTENANCE_TIME,
    commit_times: Sequence[datetime] = COMMIT_TIMES,
) -> DataFrame:
    """List a versioned table's data files and flag those that no retained version references (a vacuum dry run).

    `table` is the workspace name or path of an existing table. If omitted, `silver/staff_loads` is used, after
    committing any of its four loads that are still pending. The unreferenced files are published as
    `upkeep/unneeded_files`, and the `unneeded_files` report gives their count and total size.
    """
    lake = FleetLake(spark, source, workspace)
    if not table:
        versioned_table = _build_staff_history(lake, commit_times)
    elif table.startswith("/") or ":" in table:
        versioned_table = VersionedTable(spark, table)
    else:
        versioned_table = VersionedTable.named(lake.workspace, table)
    files = lake.workspace.publish(
        file_usage(versioned_table, timedelta(hours=retain_hours), now), "upkeep/files"
    )
    unreferenced_files = lake.workspace.publish(
        files.filter("unneeded").drop("unneeded"), "upkeep/unneeded_files"
    )
    reclaimable_totals = unreferenced_files.agg(
        F.count("*").alias("files"), F.zeroifnull(F.sum("size_bytes")).alias("bytes")
    )
    lake.workspace.report("unneeded_files", reclaimable_totals.first().asDict())
    return files


def _build_staff_history(
    lake: FleetLake, commit_times: Sequence[datetime]
) -> VersionedTable:
    """Build a four-commit staff history: full load, legacy-only overwrite, modern staff append and full reload."""
    table = VersionedTable.named(lake.workspace, "silver/staff_loads")
    raw_df = lake.derive("bronze/staff")
    legacy, modern = (
        silver.standardise_staff(raw_df.filter(raw_df.data_source == name))
        for name in ("system1", "system2")
    )
    commit_pending_steps(
        table,
        lambda: table.overwrite(lake.derive("silver/staff"), at=commit_times[0]),
        lambda: table.overwrite(legacy, at=commit_times[1]),
        lambda: table.append(modern, at=commit_times[2]),
        lambda: table.overwrite(lake.derive("silver/staff"), at=commit_times[3]),
    )
    return table
