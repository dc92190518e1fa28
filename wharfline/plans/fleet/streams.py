"""Streaming fleet pipeline: each run incrementally loads bronze and silver, then refreshes gold."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wharfline.operators.quality import count_expectations, flag_expectations
from wharfline.plans.defaults import RUN_DATE
from wharfline.plans.fleet import gold, silver
from wharfline.plans.registry import job
from wharfline.session import run_concurrently
from wharfline.sources.tables import SourceLike, stream_source
from wharfline.streaming.sinks import append_to_table, stream_table, await_queries
from wharfline.workspace import Workspace

CITY_RULES = {"valid_latitude": "latitude > -90 AND latitude < 90"}


@job
def stream_fleet_silver_shipments(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stream shipments through bronze into silver. Unlike the batch load, keep all rows and set null flags to false."""
    workspace = workspace or Workspace.scratch(spark)
    bronze = _stream_through_bronze(
        stream_source(spark, source, "shipments"), workspace, "shipments"
    )
    enriched = silver.enrich_shipments(bronze, run_date).fillna(
        False, silver.SHIPMENT_FLAGS
    )
    return _write_silver(enriched, workspace, "shipments")


@job
def stream_fleet_silver_staff(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Stream both staff systems into one bronze table with a merged schema, then standardise into silver."""
    workspace = workspace or Workspace.scratch(spark)
    staff = silver.merge_staff(
        *(
            stream_source(spark, source, table)
            for table in ("staff_legacy", "staff_modern")
        )
    )
    return _write_silver(
        silver.standardise_staff(_stream_through_bronze(staff, workspace, "staff")),
        workspace,
        "staff",
    )


@job
def stream_fleet_silver_geotag(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Stream cities into silver, dropping duplicates however late they arrive, and flag invalid latitudes.

    Flagged rows are kept. The `geotag_quality` report counts the rows that pass and fail.
    """
    workspace = workspace or Workspace.scratch(spark)
    bronze = _stream_through_bronze(
        stream_source(spark, source, "city_master"), workspace, "geotag"
    )
    cities = _write_silver(
        flag_expectations(silver.scrub_cities(bronze), CITY_RULES), workspace, "geotag"
    )
    rule_counts = count_expectations(cities, CITY_RULES).collect()
    workspace.report(
        "geotag_quality",
        {
            rule: {"passed": passed, "failed": failed}
            for rule, passed, failed in rule_counts
        },
    )
    return cities


@job
def stream_fleet_city_stats(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Process new shipments, then refresh the gold table of cost, count and mean weight per source city."""
    workspace = workspace or Workspace.scratch(spark)
    shipments = stream_fleet_silver_shipments(spark, source, workspace)
    return workspace.publish(gold.city_statistics(shipments), "stream_gold/city_stats")


@job
def stream_fleet_staff_geo(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Process new staff and cities, then refresh the gold table of staff with their hub's coordinates.

    Gold is a batch join of the silver tables, so late-arriving cities still match without streaming join state.
    """
    workspace = workspace or Workspace.scratch(spark)
    loaders = (stream_fleet_silver_staff, stream_fleet_silver_geotag)
    staff, cities = run_concurrently(
        spark, [partial(loader, spark, source, workspace) for loader in loaders]
    )
    return workspace.publish(
        gold.join_staff_locations(staff, cities).drop("vehicle_type"),
        "stream_gold/staff_geo",
    )


def _stream_through_bronze(
    raw_df: DataFrame, workspace: Workspace, dataset: str
) -> DataFrame:
    await_queries(append_to_table(raw_df, workspace, f"stream_bronze/{dataset}"))
    return stream_table(workspace, f"stream_bronze/{dataset}")


def _write_silver(df: DataFrame, workspace: Workspace, dataset: str) -> DataFrame:
    await_queries(append_to_table(df, workspace, f"stream_silver/{dataset}"))
    return silver.drop_load_timestamps(workspace.table(f"stream_silver/{dataset}"))
