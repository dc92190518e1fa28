"""Ingest CSV feeds from the landing zone. Every job supports both directories and a packed landing table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharfline.functions.text import extract_file_name_part, build_full_name
from wharfline.operators.joins import without_partner
from wharfline.operators.sets import union_by_name, union_with_source_label
from wharfline.plans.defaults import RUN_DATE, RUN_USER
from wharfline.plans.registry import job
from wharfline.session import run_concurrently, create_small_dataframe
from wharfline.sources.delimited import (
    BAD_RECORD_POLICIES,
    ERROR_COLUMN,
    OTHER_FIELDS_COLUMN,
    BadRecordError,
    QuoteOptions,
    apply_bad_record_policy,
    count_ragged_rows,
    header_positions,
    parse_by_header,
    parse_by_position,
    parse_quoted,
    records,
    select_fields,
)
from wharfline.sources.files import LOSSLESS_OPTIONS, read_files, write_files
from wharfline.sources.landing import open_feed
from wharfline.sources.schemas import evolve_schema, infer_columns
from wharfline.sources.tables import SCHEMAS, SourceLike
from wharfline.versioned.table import VersionedTable
from wharfline.workspace import Workspace

log = logging.getLogger(__name__)

# The declared schema of each feed.
CUSTOMER_FIELDS = SCHEMAS["cust_master"]
REGIONAL_FIELDS = "cid bigint, fname string, lname string, age int, prof string"
SALES_FIELDS = "sales_id string, product_id string, region string, sales_amount string, sales_date string"
DAILY_FIELDS = "custid string, name string, age string, profession string, lname string"
ADDRESS_FIELDS = "eid bigint, ename string, address string"

ADDRESS_QUOTING = QuoteOptions(quote="'", escape="~", comment="#")
UNQUOTED_FEEDS = ("branches", "daily", "emp", "regional", "staff")
COMMENT_PREFIXES = {"addresses": ADDRESS_QUOTING.comment}
FEEDS_WITH_HEADER = (*COMMENT_PREFIXES, *UNQUOTED_FEEDS)
INFERRED_COLUMNS_DATASET = "feeds/inferred_columns"


@job
def regional_feed_to_table(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    run_date: date = RUN_DATE,
    user: str = RUN_USER,
) -> DataFrame:
    """Publish the regional customer files as one table. Region and data date are only available in the file names."""
    workspace = workspace or Workspace.scratch(spark)
    lines = open_feed(spark, source, "regional").headed_lines(
        positions=header_positions(REGIONAL_FIELDS)
    )
    details = parse_by_header(lines, REGIONAL_FIELDS).select(
        "cid",
        build_full_name("fname", "lname").alias("fullname"),
        "age",
        "prof",
        F.lit(run_date).alias("load_dt"),
        extract_file_name_part("file_path", 1).alias("source"),
        extract_file_name_part("file_path", 2).alias("data_dt"),
        F.lit(user).alias("created_by"),
    )
    return workspace.publish(details, "feeds/customer_detail")


@job
def customer_csv_quarantine(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish valid customer records, quarantine bad records as CSV with their raw lines, and return both.

    Both row counts are recorded in the `customer_quarantine` report.
    """
    workspace = workspace or Workspace.scratch(spark)
    parsed = parse_by_position(
        open_feed(spark, source, "customers").lines(), CUSTOMER_FIELDS
    )
    metrics = Observation()
    is_bad = F.isnotnull(ERROR_COLUMN)
    quarantine_path = workspace.path("feeds/customer_rejects")
    observed = parsed.observe(
        metrics,
        F.count_if(~is_bad).alias("good_rows"),
        F.count_if(is_bad).alias("bad_rows"),
    )
    valid_records, _ = run_concurrently(
        spark,
        [
            lambda: workspace.publish(
                apply_bad_record_policy(observed, "drop"), "feeds/customers"
            ),
            lambda: write_files(
                parsed.filter(is_bad), quarantine_path, "csv", **LOSSLESS_OPTIONS["csv"]
            ),
        ],
    )
    workspace.report("customer_quarantine", metrics.get)
    return union_by_name(
        [
            valid_records,
            read_files(
                spark, quarantine_path, "csv", parsed.schema, **LOSSLESS_OPTIONS["csv"]
            ),
        ]
    )


@job
def customer_csv_read_modes(
    spark: SparkSession,
    source: SourceLike,
    *,
    policies: Sequence[str] = BAD_RECORD_POLICIES,
) -> DataFrame:
    """Report the customer feed's outcome and row count per bad-record policy. A failure logs the offending line."""
    parsed = parse_by_position(
        open_feed(spark, source, "customers").lines(), CUSTOMER_FIELDS
    )

    def evaluate_policy(policy: str) -> DataFrame:
        try:
            return apply_bad_record_policy(parsed, policy).select(
                F.lit(False).alias("failed"), F.count("*").alias("row_count")
            )
        except BadRecordError as error:
            log.warning("%s", error)
            return create_small_dataframe(
                spark, [(True, None)], "failed boolean, row_count bigint"
            )

    return union_with_source_label(
        {policy: evaluate_policy(policy) for policy in policies}, "mode"
    )


@job
def branch_sales_recursive_scan(
    spark: SparkSession,
    source: SourceLike,
    *,
    paths: str | Sequence[str] = ("branches",),
    name_pattern: str = "sales*",
    delimiter: str = ",",
) -> DataFrame:
    """Recursively read the branch sales files matching `name_pattern` into one DataFrame of string columns."""
    lines = open_feed(spark, source, paths, name_pattern).headed_lines()
    return apply_bad_record_policy(
        parse_by_position(records(lines), SALES_FIELDS, delimiter), "keep"
    )


@job
def daily_schema_merge(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Append new daily files to one table, evolving its schema as their headers add columns.

    Each file is parsed by its own header, so column order may vary. New columns are null for existing rows.
    """
    table = VersionedTable.named(workspace or Workspace.scratch(spark), "feeds/daily")
    lines = open_feed(spark, source, "daily").headed_lines()
    if table.exists():
        lines = without_partner(lines, table.read(), ["file_path"])
    existing_fields = [
        field
        for field in table.latest().schema
        if field.name not in ("file_path", OTHER_FIELDS_COLUMN)
    ]
    schema, has_other_fields = evolve_schema(lines, StructType(existing_fields))
    table.append(
        parse_by_header(lines, schema, keep_others=has_other_fields), add_columns=True
    )
    return select_fields(table.read(), f"file_path string, {DAILY_FIELDS}")


@job
def landed_schema_inference(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    feeds: Sequence[str] = UNQUOTED_FEEDS,
) -> DataFrame:
    """Infer each feed's columns and types from all its data, and publish them for later reads.

    `wharfline.sources.schemas.build_inferred_schema` builds a feed's schema from the `feeds/inferred_columns` table.
    """
    inferred = infer_columns(
        open_feed(spark, source, feeds).headed_lines(), _feed_name()
    )
    return (workspace or Workspace.scratch(spark)).publish(
        inferred, INFERRED_COLUMNS_DATASET
    )


@job
def landed_header_drift(
    spark: SparkSession, source: SourceLike, *, feeds: Sequence[str] = FEEDS_WITH_HEADER
) -> DataFrame:
    """Report schema drift: each feed's distinct headers, with file and record counts and first and last seen times.

    Empty files are grouped under a null header.
    """
    feeds_by_prefix = {
        comment_prefix: open_feed(
            spark,
            source,
            [feed for feed in feeds if COMMENT_PREFIXES.get(feed) == comment_prefix],
        )
        for comment_prefix in set(map(COMMENT_PREFIXES.get, feeds))
    }
    lines = union_by_name(
        feed.headed_lines(comment_prefix)
        for comment_prefix, feed in feeds_by_prefix.items()
    )
    record_counts = lines.groupBy("file_path", "header").agg(
        F.count_if(~F.col("is_header")).alias("records")
    )
    modified_times = union_by_name(
        feed.files().select("file_path", "modified_at")
        for feed in feeds_by_prefix.values()
    )
    header_groups = record_counts.join(modified_times, "file_path").groupBy(
        _feed_name().alias("feed"), "header"
    )
    return header_groups.agg(
        F.count("*").alias("file_count"),
        F.sum("records").alias("record_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


@job
def address_quoted_csv(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    quoting: QuoteOptions = ADDRESS_QUOTING,
) -> DataFrame:
    """Combine address files with embedded commas and quotes into one CSV directory, using the same quote options."""
    path = (workspace or Workspace.scratch(spark)).path("feeds/addresses")
    lines = open_feed(spark, source, "addresses").headed_lines(quoting.comment)
    addresses = parse_quoted(records(lines), ADDRESS_FIELDS, quoting)
    write_files(addresses, path, "csv", **quoting.options())
    return read_files(spark, path, "csv", addresses.schema, **quoting.options())


@job
def staff_ragged_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the rows in each staff file that have fewer or more fields than the header, to detect corrupt exports."""
    return count_ragged_rows(open_feed(spark, source, "staff").headed_lines())


def _feed_name() -> Column:
    """Extract the feed name, which is the top-level directory of `file_path`."""
    return F.substring_index("file_path", "/", 1)
