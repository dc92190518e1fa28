"""Lifecycle jobs for the review table: loading exports, applying corrections and restoring earlier versions."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.changes import MergeRule
from wharfline.operators.cleansing import deduplicate_by_key
from wharfline.operators.sets import union_with_source_label
from wharfline.plans.defaults import COMMIT_TIMES, MAINTENANCE_TIME
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike, read_source
from wharfline.sql import TableState, register_snapshots
from wharfline.versioned.batches import commit_pending_steps
from wharfline.versioned.changes import delete, merge, restore, diff_versions, update
from wharfline.versioned.table import Version, VersionedTable
from wharfline.versioned.upkeep import vacuum_table, clone, file_usage
from wharfline.workspace import Workspace

# Columns that a later export may update. Merges never change an existing review's rating or date.
UPDATABLE_COLUMNS = ("usefulcount", "drugname", "condition_name")
UPSERT_RULE = MergeRule(("uniqueid",), UPDATABLE_COLUMNS)
SYNC_RULE = MergeRule(("uniqueid",), UPDATABLE_COLUMNS, delete_missing=True)

# Editorial rules: decrement the rating of reviews with no useful votes, and delete reviews dated after the cutoff.
UNHELPFUL_CONDITION = "usefulcount = 0"
RATING_PENALTY = {"rating": "rating - 1"}
AFTER_CUTOFF_CONDITION = "review_date > DATE '2012-02-28'"

TIME_TRAVEL_TIMESTAMP = datetime(2026, 1, 2, 12, tzinfo=UTC)

RATING_SHIFT_SQL = """
    SELECT drugname,
           count_if(NOT is_after) AS reviews_before,
           count_if(is_after) AS reviews_after,
           avg(rating) FILTER (WHERE NOT is_after) AS avg_rating_before,
           avg(rating) FILTER (WHERE is_after) AS avg_rating_after,
           avg_rating_after - avg_rating_before AS rating_shift
    FROM (
        SELECT drugname, rating, false AS is_after FROM earlier_reviews
        UNION ALL SELECT drugname, rating, true FROM later_reviews
    )
    GROUP BY drugname
"""


@job
def reviews_merge_upsert(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Load the first export's reviews rated 8 or lower, then upsert the second export."""
    return _merge_exports(spark, source, workspace, UPSERT_RULE).read()


@job
def reviews_merge_sync(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert as in `reviews_merge_upsert`, and also delete reviews missing from the second export."""
    return _merge_exports(spark, source, workspace, SYNC_RULE).read()


@job
def reviews_merge_changes(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Return the rows added (1) and removed (-1) by `reviews_merge_sync`, for auditing before downstream use.

    An updated review appears as both a removal and an addition. Unchanged reviews are omitted.
    """
    table = _merge_exports(spark, source, workspace, SYNC_RULE)
    merge_version = table.latest()
    return diff_versions(table, table.version(merge_version.number - 1), merge_version)


@job
def reviews_update_delete(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Load the latest reviews, then apply the rating penalty and the cutoff delete as separate commits."""
    table = _get_table(spark, workspace, "edited")
    for step in _build_commit_steps(table, source)[:3]:
        step()
    return table.read()


@job
def reviews_time_travel(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    as_of: datetime = TIME_TRAVEL_TIMESTAMP,
    commit_times: Sequence[datetime] = COMMIT_TIMES,
) -> DataFrame:
    """Apply the editorial rules, then return each review's rating at version 0, at `as_of` and at the latest version."""
    table = _get_table(spark, workspace, "timeline")
    commit_pending_steps(table, *_build_commit_steps(table, source, commit_times)[:3])
    versions = {
        "version": table.version(0),
        "timestamp": table.version_at(as_of),
        "latest": table.latest(),
    }

    def read_ratings(version: Version) -> DataFrame:
        return table.read(version.number).select(
            F.lit(version.number).alias("version"), "uniqueid", "rating"
        )

    return union_with_source_label(
        {label: read_ratings(version) for label, version in versions.items()}, "read_as"
    )


@job
def reviews_rating_shift(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    before_version: int = 0,
    after_time: datetime = TIME_TRAVEL_TIMESTAMP,
    commit_times: Sequence[datetime] = COMMIT_TIMES,
) -> DataFrame:
    """Compare each drug's ratings between the snapshots at `before_version` and `after_time`, using Spark SQL.

    The commits load the first export, overwrite it with the second, and delete reviews after the cutoff. Both
    snapshots remain queryable in SQL as `earlier_reviews` and `later_reviews`.
    """
    table = _get_table(spark, workspace, "exports")
    commit_pending_steps(
        table,
        lambda: table.overwrite(_read_export(spark, source, 1), at=commit_times[0]),
        lambda: table.overwrite(_read_export(spark, source, 2), at=commit_times[1]),
        lambda: delete(table, AFTER_CUTOFF_CONDITION, at=commit_times[2]),
    )
    snapshots = {
        "earlier_reviews": TableState(table, before_version),
        "later_reviews": TableState(table, after_time),
    }
    register_snapshots(spark, snapshots)
    return spark.sql(RATING_SHIFT_SQL)


@job
def reviews_restore_history(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Restore the version before the cutoff delete, and return the commit history with per-version summary metrics."""
    table = _get_table(spark, workspace, "restored")
    commit_pending_steps(table, *_build_commit_steps(table, source))
    history = table.history().select("version", "operation", "rows_affected")
    return history.join(_summarize_versions(table), "version", "left")


@job
def reviews_retention_cleanup(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    retain_hours: int = 168,
    now: datetime = MAINTENANCE_TIME,
    commit_times: Sequence[datetime] = COMMIT_TIMES,
) -> DataFrame:
    """Apply the edits and restore, vacuum versions past the retention period, and report which remain readable.

    The dry run publishes the files eligible for deletion as `reviews/unneeded_files` and summarizes them in the
    `cleanup_plan` report. The `cleanup` report records what was actually deleted.
    """
    workspace = workspace or Workspace.scratch(spark)
    table = _get_table(spark, workspace, "retained")
    commit_pending_steps(table, *_build_commit_steps(table, source, commit_times))
    retention = timedelta(hours=retain_hours)
    workspace.publish(
        file_usage(table, retention, now).filter("unneeded"), "reviews/unneeded_files"
    )
    workspace.report(
        "cleanup_plan", asdict(vacuum_table(table, retention, now, dry_run=True))
    )
    workspace.report("cleanup", asdict(vacuum_table(table, retention, now)))
    history = table.history().select("version", "readable")
    return history.join(
        _summarize_versions(table).drop("rating_sum"), "version", "left"
    )


@job
def reviews_clone_isolation(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Create full (backup) and shallow clones, delete from the parent, update the shallow clone, and return all three."""
    workspace = workspace or Workspace.scratch(spark)
    tables = {
        name: _get_table(spark, workspace, name)
        for name in ("parent", "full", "shallow")
    }
    tables["parent"].overwrite(_read_latest_reviews(spark, source))
    clone(tables["parent"], tables["full"], refresh=True)
    clone(tables["parent"], tables["shallow"], shallow=True, refresh=True)
    delete(tables["parent"], AFTER_CUTOFF_CONDITION)
    update(tables["shallow"], UNHELPFUL_CONDITION, RATING_PENALTY)
    reviews_by_table = {
        name: table.read().select("uniqueid", "rating", "review_date")
        for name, table in tables.items()
    }
    return union_with_source_label(reviews_by_table, "table_name")


def _get_table(
    spark: SparkSession, workspace: Workspace | None, name: str
) -> VersionedTable:
    return VersionedTable.named(
        workspace or Workspace.scratch(spark), f"reviews/{name}"
    )


def _read_latest_reviews(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read reviews deduplicated by ID, keeping each review's record from its latest export."""
    return deduplicate_by_key(
        read_source(spark, source, "drug_reviews"), ["uniqueid"], ["export_no"]
    ).drop("export_no")


def _read_export(spark: SparkSession, source: SourceLike, export_no: int) -> DataFrame:
    return (
        read_source(spark, source, "drug_reviews")
        .filter(F.col("export_no") == export_no)
        .drop("export_no")
        .distinct()
    )


def _merge_exports(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None,
    rule: MergeRule,
) -> VersionedTable:
    first_export, second_export = (
        _read_export(spark, source, export_no) for export_no in (1, 2)
    )
    table = _get_table(spark, workspace, "merged")
    table.overwrite(first_export.filter(F.col("rating") <= 8))
    merge(table, second_export, rule)
    return table


def _build_commit_steps(
    table: VersionedTable,
    source: SourceLike,
    commit_times: Sequence[datetime | None] = (None,) * 4,
) -> list[Callable[[], Version]]:
    """Return steps that load the reviews, apply the rating penalty, delete post-cutoff reviews and roll back the delete."""
    return [
        lambda: table.overwrite(
            _read_latest_reviews(table.spark, source), at=commit_times[0]
        ),
        lambda: update(table, UNHELPFUL_CONDITION, RATING_PENALTY, at=commit_times[1]),
        lambda: delete(table, AFTER_CUTOFF_CONDITION, at=commit_times[2]),
        lambda: restore(table, 1, at=commit_times[3]),
    ]


def _summarize_versions(table: VersionedTable) -> DataFrame:
    """Compute each readable version's row count and rating sum from its data files rather than the commit history."""
    aggregations = (
        F.count("*").alias("row_count"),
        F.sum("rating").alias("rating_sum"),
    )
    readable_versions = [
        version for version in table.versions() if not table.is_expired(version.number)
    ]
    return union_with_source_label(
        {
            version.number: table.scan(version).agg(*aggregations)
            for version in readable_versions
        },
        "version",
    )
