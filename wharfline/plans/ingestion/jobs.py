"""Incremental loads into bronze. Rerunning a job in the same workspace processes only newly landed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.dates import parse_iso_timestamp
from wharfline.operators.quality import holds
from wharfline.plans.registry import job
from wharfline.sources.delimited import RESCUE_COLUMN, select_fields
from wharfline.sources.documents import parse_json
from wharfline.sources.landing import open_feed
from wharfline.sources.schemas import SchemaStore, infer_columns, build_inferred_schema
from wharfline.sources.tables import SourceLike
from wharfline.streaming.ingest import (
    archive_files,
    file_ledger,
    ingest_csv,
    ingest_growing_csv,
)
from wharfline.streaming.sinks import (
    append_to_folder,
    append_to_table,
    stream_folder,
    stream_table,
    upsert_latest,
    await_queries,
)
from wharfline.versioned.table import VersionedTable
from wharfline.workspace import Workspace

REGISTRATION_SCHEMA = "struct<uid string, user struct<name string, email string, location string, registered string>>"

# The employee feed's original fields, and the fields known to have been added later.
EMPLOYEE_FIELDS = "id bigint, name string, age int"
LATER_EMPLOYEE_FIELDS = (
    "city_name string, dept string, year string, month string, city string"
)


def flatten_registrations(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten each API response to one row. `data` is first read as a string, as it may be an object or JSON string."""
    data = parse_json(
        parse_json("body", "struct<data string>")["data"], REGISTRATION_SCHEMA
    )
    return responses.select(
        "file_path", *passthrough_columns, data.alias("data")
    ).select(
        "file_path",
        "data.uid",
        *(
            F.col(f"data.user.{field}").alias(f"user_{field}")
            for field in ("name", "email", "location")
        ),
        parse_iso_timestamp("data.user.registered").alias("user_registered_ts"),
        *passthrough_columns,
    )


def archive_landed_files(
    spark: SparkSession, source: SourceLike, workspace: Workspace
) -> DataFrame:
    """Append newly landed files from all feeds to the bronze archive and return the archive."""
    await_queries(
        archive_files(
            _stream_landed_files(source, "*", workspace, "bronze/files"),
            workspace,
            "bronze/files",
        )
    )
    return VersionedTable.named(workspace, "bronze/files").read()


@job
def stream_api_registrations(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Flatten landed API responses into a bronze directory and table. A malformed response yields a row of nulls.

    The table is streamed from the directory with a separate checkpoint, so each response is parsed only once.
    """
    workspace = workspace or Workspace.scratch(spark)
    registrations = flatten_registrations(
        _stream_landed_files(source, "api", workspace, "bronze/registration_files")
    )
    timestamped_df = registrations.withColumn("ingested_at", F.current_timestamp())
    await_queries(
        append_to_folder(timestamped_df, workspace, "bronze/registration_files")
    )
    bronze_stream = stream_folder(
        workspace, "bronze/registration_files", timestamped_df.schema
    )
    await_queries(append_to_table(bronze_stream, workspace, "bronze/registrations"))
    return workspace.table("bronze/registrations").drop("ingested_at")


@job
def stream_api_signups(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Stream API responses through bronze and silver into daily sign-ups per location, counting each driver once.

    Responses without a uid are quarantined with their raw body in `quarantine/signups`. The latest response per uid is
    upserted into silver regardless of arrival order. Gold is then refreshed; its `responses` column counts all bronze
    records for the drivers in each group.
    """
    workspace = workspace or Workspace.scratch(spark)
    bronze = "bronze/signups"
    silver = "silver/drivers"
    has_uid = holds(F.col("uid") != "")
    responses = flatten_registrations(
        _stream_landed_files(source, "api", workspace, bronze), "modified_at", "body"
    )
    await_queries(
        append_to_table(
            responses.withColumn("body", F.when(~has_uid, F.col("body"))),
            workspace,
            bronze,
        )
    )
    bronze_stream = stream_table(workspace, bronze)
    await_queries(
        append_to_table(
            bronze_stream.filter(~has_uid).select("file_path", "body"),
            workspace,
            "quarantine/signups",
        ),
        upsert_latest(
            bronze_stream.filter(has_uid).drop("body"),
            workspace,
            silver,
            ["uid"],
            ["modified_at", "file_path"],
        ),
    )
    drivers = workspace.table(silver).join(
        workspace.table(bronze).filter(has_uid).groupBy("uid").count(), "uid"
    )
    signups = drivers.groupBy(
        _utc_date("user_registered_ts").alias("signup_date"), "user_location"
    ).agg(F.count("*").alias("drivers"), F.sum("count").alias("responses"))
    return workspace.publish(signups, "gold/daily_signups")


@job
def stream_emp_ingest(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    fail_on_unknown_columns: bool = False,
    files_per_batch: int = 0,
    interval: str = "",
) -> DataFrame:
    """Load employee CSV files using the stored schema, either ignoring or failing on unknown columns.

    `files_per_batch` caps the files per micro-batch (0 for no limit); for a packed landing zone, it applies to the
    table's underlying data files. If a trigger `interval` is set, the job runs until stopped.
    """
    workspace = workspace or Workspace.scratch(spark)
    files = _stream_landed_files(
        source, "emp", workspace, "bronze/employees", files_per_batch
    )
    mode = "fail" if fail_on_unknown_columns else "ignore"
    await_queries(
        ingest_csv(
            files, workspace, "bronze/employees", EMPLOYEE_FIELDS, mode, interval
        )
    )
    return workspace.table("bronze/employees")


@job
def stream_emp_add_columns(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Load employee CSV files with header-based schema evolution and return the known columns."""
    workspace = workspace or Workspace.scratch(spark)
    dataset = "bronze/employees_wide"
    await_queries(
        ingest_growing_csv(
            _stream_landed_files(source, "emp", workspace, dataset),
            workspace,
            dataset,
            EMPLOYEE_FIELDS,
        )
    )
    known_fields = f"file_path string, {EMPLOYEE_FIELDS}, {LATER_EMPLOYEE_FIELDS}"
    return select_fields(VersionedTable.named(workspace, dataset).read(), known_fields)


@job
def stream_emp_rescue(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Load employee CSV files with a fixed schema, capturing values that don't match it in `rescued_data`.

    The `employee_rescue` report counts the rows with rescued data.
    """
    workspace = workspace or Workspace.scratch(spark)
    dataset = "bronze/employees_rescued"
    await_queries(
        ingest_csv(
            _stream_landed_files(source, "emp", workspace, dataset),
            workspace,
            dataset,
            EMPLOYEE_FIELDS,
            "rescue",
        )
    )
    employees = workspace.table(dataset)
    counts = employees.agg(
        F.count("*").alias("rows"), F.count(RESCUE_COLUMN).alias("rescued_rows")
    )
    workspace.report("employee_rescue", counts.first().asDict())
    return employees


@job
def stream_feed_ingest(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    feed: str = "branches",
    interval: str = "",
) -> DataFrame:
    """Load any CSV feed with headers, inferring and storing its schema on the first run.

    Later values and columns that don't match the stored schema are captured in `rescued_data`.
    """
    workspace = workspace or Workspace.scratch(spark)
    dataset = f"bronze/{feed}"
    schema_store = SchemaStore(spark, workspace.path("schemas"))
    if not (schema := schema_store.get(feed)):
        inferred_columns = infer_columns(
            open_feed(spark, source, feed).headed_lines(), F.lit(feed)
        )
        schema = schema_store.put(feed, build_inferred_schema(inferred_columns, feed))
    await_queries(
        ingest_csv(
            _stream_landed_files(source, feed, workspace, dataset),
            workspace,
            dataset,
            schema,
            "rescue",
            interval,
        )
    )
    return workspace.table(dataset)


@job
def stream_file_ledger(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Archive newly landed files in bronze and publish an audit ledger showing each was ingested exactly once."""
    workspace = workspace or Workspace.scratch(spark)
    return workspace.publish(
        file_ledger(archive_landed_files(spark, source, workspace)), "audit/file_ledger"
    )


def _stream_landed_files(
    source: SourceLike,
    feed: str,
    workspace: Workspace,
    dataset: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Read a feed's files as the streaming source for `dataset`."""
    return open_feed(workspace.spark, source, feed).stream(
        files_per_batch, spool=workspace.path(f"spool/{dataset}")
    )


def _utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_column) / 86_400).cast("int")
    )
