"""Sync the crew table from landed extracts or directly from the database.

Every job commits the number of the last loaded extract atomically with the data, so a rerun in the same workspace
resumes from the first extract that has not been loaded.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.money import total
from wharfline.operators.changes import MergeRule
from wharfline.operators.cleansing import deduplicate_by_key
from wharfline.operators.joins import with_match_flag
from wharfline.plans.crew.extracts import (
    EXTRACT_FIELDS,
    CrewSource,
    list_extract_numbers_after,
    read_extract,
)
from wharfline.plans.fleet.silver import read_shipments
from wharfline.plans.registry import job
from wharfline.sources.tables import Source, SourceLike, read_source, stream_source
from wharfline.storage import materialize
from wharfline.streaming.sinks import upsert_latest, await_queries
from wharfline.versioned.changes import delete_not_matched_by_source, merge
from wharfline.versioned.incremental import (
    SnapshotCdcPipeline,
    append_changes,
    with_scd2_columns,
)
from wharfline.versioned.table import VersionedTable
from wharfline.workspace import Workspace

KEY = ("shipment_id",)
DETAIL_COLUMNS = ("first_name", "last_name", "age", "role", "updated_at")
_WRITER_ID = "crew_extracts"
_TRACKED_FIELDS = (
    "shipment_id bigint, first_name string, last_name string, age int, role string"
)
_WORKLOAD_FIELDS = (
    "extract_no int, role string, contacts bigint, unmatched_contacts bigint, shipment_count bigint, "
    "total_cost decimal(28,2)"
)


@job
def crew_initial_copy(
    spark: SparkSession, source: CrewSource, workspace: Workspace | None = None
) -> DataFrame:
    """Run the initial bronze load from the database or its first extract, unless the table already exists."""
    table = _get_table(spark, workspace, "bronze")
    if not table.exists():
        first_extract_no = next(list_extract_numbers_after(spark, source, None), None)
        table.overwrite(
            read_extract(spark, source, first_extract_no).drop("extract_no")
        )
    return table.read()


@job
def crew_incremental_append(
    spark: SparkSession, source: CrewSource, workspace: Workspace | None = None
) -> DataFrame:
    """Load the first extract in full, then append only the modified rows of later extracts, keeping old versions."""
    return _load_history(_get_table(spark, workspace, "history"), source).read()


@job
def crew_version_history(
    spark: SparkSession, source: CrewSource, workspace: Workspace | None = None
) -> DataFrame:
    """Return every loaded version of each contact with SCD Type 2 columns for recency and end of validity.

    Registers current and historical versions as the temp views `crew_current` and `crew_earlier`.
    """
    versions = with_scd2_columns(
        crew_incremental_append(spark, source, workspace).drop("extract_no"),
        KEY,
        "updated_at",
    )
    versions.filter("is_current").createOrReplaceTempView("crew_current")
    versions.filter("NOT is_current").createOrReplaceTempView("crew_earlier")
    return versions


@job
def crew_purge_absent(
    spark: SparkSession, source: CrewSource, workspace: Workspace | None = None
) -> DataFrame:
    """Update the history table, then delete all versions of the contacts missing from the latest extract."""
    table = _load_history(_get_table(spark, workspace, "history"), source)
    delete_not_matched_by_source(
        table, read_extract(spark, source, _get_last_loaded_extract(table)), KEY
    )
    return table.read()


@job
def crew_missed_changes(
    spark: SparkSession, source: CrewSource, workspace: Workspace | None = None
) -> DataFrame:
    """Return the contacts in the latest extract that are `missing` or `stale` in the incrementally loaded table.

    Loading by modification time skips changes that were committed late or did not update the timestamp. The returned
    rows can be used to backfill them.
    """
    table = _load_history(_get_table(spark, workspace, "history"), source)
    latest_records = deduplicate_by_key(table.read(), KEY, ["extract_no"]).drop(
        "extract_no"
    )
    missed = (
        read_extract(spark, source, _get_last_loaded_extract(table))
        .drop("extract_no")
        .subtract(latest_records)
    )
    problem = F.when(F.col("is_known"), "stale").otherwise("missing")
    return with_match_flag(missed, table.read(), KEY, "is_known").select(
        *KEY, *DETAIL_COLUMNS, problem.alias("problem")
    )


@job
def crew_overwrite_sync(
    spark: SparkSession, source: CrewSource, workspace: Workspace | None = None
) -> DataFrame:
    """Merge each extract into an SCD Type 1 mirror table. `inserted_in` is the extract that last inserted the key."""
    table = _get_table(spark, workspace, "mirror")
    if not table.exists():
        table.create(EXTRACT_FIELDS.replace("extract_no", "inserted_in"))
    rule = MergeRule(KEY, update=DETAIL_COLUMNS, delete_missing=True)
    for extract_no in list_extract_numbers_after(
        spark, source, _get_last_loaded_extract(table)
    ):
        extract = read_extract(spark, source, extract_no).withColumnRenamed(
            "extract_no", "inserted_in"
        )
        merge(table, extract, rule, progress={_WRITER_ID: extract_no})
    return table.read()


@job
def crew_change_cycle(
    spark: SparkSession, source: CrewSource, workspace: Workspace | None = None
) -> DataFrame:
    """Capture each extract's inserts, updates and deletes in a change feed and apply them to an SCD Type 2 dimension.

    Rows are compared by value, so changes are detected even if the timestamp was not updated. The table history of
    `crew/change_feed` records the change counts for each extract.
    """
    workspace = workspace or Workspace.scratch(spark)
    feed, dimension = (
        _get_table(spark, workspace, name) for name in ("change_feed", "dimension")
    )
    pipeline = SnapshotCdcPipeline(feed, dimension, KEY, _TRACKED_FIELDS)
    for extract_no in list_extract_numbers_after(spark, source, pipeline.last_captured):
        pipeline.capture(
            read_extract(spark, source, extract_no).drop("updated_at", "extract_no"),
            extract_no,
        )
    pipeline.apply()
    return dimension.read()


@job
def crew_workload_refresh(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    sync: bool = True,
) -> DataFrame:
    """Sync the crew mirror and append a report of contacts, shipments and cost per role for each newly merged extract.

    Each report reads the mirror version committed for its extract. With `sync=False`, only backfills missing reports
    for a mirror from an earlier run.
    """
    workspace = workspace or Workspace.scratch(spark)
    if sync:
        crew_overwrite_sync(spark, source, workspace)
    reports = VersionedTable.named(workspace, "gold/crew_workload")
    if not reports.exists():
        reports.create(
            _WORKLOAD_FIELDS, served_as=workspace.table_name("gold/crew_workload")
        )
    get_costs = cache(lambda: materialize(shipment_costs(spark, source)))
    for version in _get_table(spark, workspace, "mirror").versions(
        since=reports.latest().progress.get("mirror", 0)
    ):
        extract_no = version.progress.get(_WRITER_ID)
        if extract_no is not None and not reports.latest().has_loaded(
            _WRITER_ID, extract_no
        ):
            mirror_source = Source(
                workspace.root, "versioned", as_of={"crew/mirror": version.number}
            )
            report = workload_by_role(mirror_source, get_costs()).withColumn(
                "extract_no", F.lit(extract_no)
            )
            reports.append(
                report, progress={_WRITER_ID: extract_no, "mirror": version.number}
            )
    return reports.read()


def shipment_costs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the silver row count (`rows`) and total cost (`cost`) per shipment ID."""
    aggregates = F.count("*").alias("rows"), total("shipment_cost").alias("cost")
    return read_shipments(spark, source).groupBy(*KEY).agg(*aggregates)


def workload_by_role(mirror_source: Source, costs: DataFrame) -> DataFrame:
    """Aggregate the crew mirror's contacts, shipments and cost by role. The join key is unique on both sides."""
    contacts = read_source(costs.sparkSession, mirror_source, "crew/mirror").join(
        costs, list(KEY), "left"
    )
    return contacts.groupBy(F.lower("role").alias("role")).agg(
        F.count("*").alias("contacts"),
        F.count_if(F.isnull("rows")).alias("unmatched_contacts"),
        F.zeroifnull(F.sum("rows")).alias("shipment_count"),
        total("cost").alias("total_cost"),
    )


@job
def stream_crew_upsert(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the latest record for each contact from a stream, tolerating out-of-order and replayed records."""
    workspace = workspace or Workspace.scratch(spark)
    records = stream_source(spark, source, "crew_extracts")
    await_queries(
        upsert_latest(
            records, workspace, "crew/newest", KEY, ["updated_at", "extract_no"]
        )
    )
    return _get_table(spark, workspace, "newest").read()


def _get_table(
    spark: SparkSession, workspace: Workspace | None, name: str
) -> VersionedTable:
    return VersionedTable.named(workspace or Workspace.scratch(spark), f"crew/{name}")


def _get_last_loaded_extract(table: VersionedTable) -> int | None:
    return table.latest().progress.get(_WRITER_ID)


def _load_history(table: VersionedTable, source: CrewSource) -> VersionedTable:
    if not table.exists():
        table.create(EXTRACT_FIELDS)
    for extract_no in list_extract_numbers_after(
        table.spark, source, _get_last_loaded_extract(table)
    ):
        append_changes(
            table,
            read_extract(table.spark, source, extract_no),
            "updated_at",
            _WRITER_ID,
            extract_no,
        )
    return table
