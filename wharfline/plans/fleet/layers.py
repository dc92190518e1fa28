"""Batch pipeline for the fleet's bronze, silver and gold layers.

Bronze stores the raw source data so it can be reprocessed after a rule is fixed. Silver casts and enriches it.
Gold joins and aggregates for reporting. Every dataset is overwritten, so runs are idempotent. Silver and gold
are versioned tables that support clone and restore and are left unchanged by a failed refresh. With
`reuse_inputs`, a gold job reads its existing inputs from the workspace instead of rebuilding them.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.text import build_partition_value_sql
from wharfline.operators.sets import union_by_name
from wharfline.plans.defaults import RUN_DATE
from wharfline.plans.fleet import gold, silver
from wharfline.plans.registry import job
from wharfline.session import run_concurrently
from wharfline.sources.catalog import get_partition_pruning_stats
from wharfline.sources.tables import SourceLike, read_source
from wharfline.storage import staged
from wharfline.workspace import Workspace

LAYERS = {
    "bronze": ("staff", "geotag", "shipments"),
    "silver": ("staff", "geotag", "shipments"),
    "gold": ("core", "wide", "driver_gaps", "top_three", "hub_costs"),
}
HUB_FOLDER = "hub_folder"


class DatasetSpec(NamedTuple):
    transform: Callable[..., DataFrame]
    inputs: Sequence[str]


class FleetLake:
    """Builds and reads the fleet datasets in a workspace, named `<layer>/<dataset>`."""

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        workspace: Workspace | None = None,
        run_date: date = RUN_DATE,
    ):
        self.spark = spark
        self.source = source
        self.workspace = workspace or Workspace.scratch(spark)
        self._recipes = {
            "bronze/staff": DatasetSpec(
                silver.merge_staff, ["staff_legacy", "staff_modern"]
            ),
            "bronze/geotag": DatasetSpec(lambda cities: cities, ["city_master"]),
            "bronze/shipments": DatasetSpec(lambda shipments: shipments, ["shipments"]),
            "silver/staff": DatasetSpec(silver.standardise_staff, ["bronze/staff"]),
            "silver/geotag": DatasetSpec(silver.scrub_cities, ["bronze/geotag"]),
            "silver/shipments": DatasetSpec(
                lambda shipments: silver.enrich_shipments(
                    silver.filter_valid_weight(shipments), run_date
                ),
                ["bronze/shipments"],
            ),
            "gold/core": DatasetSpec(
                lambda staff, shipments: gold.core(
                    gold.build_assignments(staff, shipments)
                ),
                ["silver/staff", "silver/shipments"],
            ),
            "gold/wide": DatasetSpec(
                lambda staff, cities, shipments: gold.wide(
                    gold.build_assignments(staff, shipments), cities
                ),
                ["silver/staff", "silver/geotag", "silver/shipments"],
            ),
            "gold/driver_gaps": DatasetSpec(
                gold.driver_gaps, ["silver/staff", "silver/shipments"]
            ),
            "gold/top_three": DatasetSpec(gold.top_three, ["gold/core"]),
            "gold/hub_costs": DatasetSpec(gold.hub_costs, ["gold/core"]),
        }

    def run_layer(self, layer: str) -> dict[str, DataFrame]:
        """Rebuild a layer from the stored upstream layer and return the written datasets."""
        if layer == "gold":
            return self._run_gold()
        refresh_tasks = [
            partial(self.refresh, f"{layer}/{dataset}") for dataset in LAYERS[layer]
        ]
        return dict(
            zip(LAYERS[layer], run_concurrently(self.spark, refresh_tasks), strict=True)
        )

    def refresh(self, name: str) -> DataFrame:
        """Rebuild a dataset from its stored inputs."""
        spec = self._recipes[name]
        return self._store(name, spec.transform(*map(self.read, spec.inputs)))

    def build(self, name: str, reuse_inputs: bool = False) -> DataFrame:
        """Refresh and return a dataset, first rebuilding its direct inputs unless `reuse_inputs` is set."""
        if not reuse_inputs:
            inputs = {
                upstream: self.derive(upstream)
                for upstream in self._recipes[name].inputs
                if upstream in self._recipes
            }
            run_concurrently(
                self.spark,
                [partial(self._store, upstream, df) for upstream, df in inputs.items()],
            )
        return silver.drop_load_timestamps(self.refresh(name))

    def derive(self, name: str) -> DataFrame:
        """Return a dataset as a single query plan over the source, without materializing intermediate datasets."""
        if name not in self._recipes:
            return self.read(name)
        spec = self._recipes[name]
        return spec.transform(*map(self.derive, spec.inputs))

    def read(self, name: str) -> DataFrame:
        """Read a stored dataset or a source table."""
        if name not in self._recipes:
            return read_source(self.spark, self.source, name)
        if name.startswith("bronze/"):
            return self.spark.read.parquet(self.workspace.path(name))
        return self.workspace.table(name)

    def _run_gold(self) -> dict[str, DataFrame]:
        """Build all gold tables from one join of staff and shipments, so the largest table is shuffled only once."""
        with staged(
            gold.build_assignments(
                self.read("silver/staff"), self.read("silver/shipments")
            )
        ) as assignments:
            builders = {
                "core": lambda: gold.core(assignments),
                "wide": lambda: gold.wide(assignments, self.read("silver/geotag")),
                "driver_gaps": lambda: gold.compute_assignment_gaps(assignments),
                "top_three": lambda: gold.top_three(gold.core(assignments)),
                "hub_costs": lambda: gold.hub_costs(assignments),
            }

            def publish(dataset: str) -> DataFrame:
                return self._store(f"gold/{dataset}", builders[dataset]())

            return dict(
                zip(
                    builders,
                    run_concurrently(
                        self.spark, [partial(publish, name) for name in builders]
                    ),
                    strict=True,
                )
            )

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a dataset. Bronze is internal to the pipeline, so it is written as files with no catalog table."""
        return (
            self.workspace.store(df, name)
            if name.startswith("bronze/")
            else self.workspace.publish(df, name)
        )


@job
def fleet_medallion_run(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    layers: Sequence[str] = tuple(LAYERS),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the given layers (all by default) in dependency order and return each stored dataset's row count."""
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"layers must be some of {', '.join(LAYERS)}")
    lake = FleetLake(spark, source, workspace, run_date)
    return union_by_name(
        df.select(
            F.lit(layer).alias("layer"),
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("row_count"),
        )
        for layer in LAYERS
        if layer in layers
        for dataset, df in lake.run_layer(layer).items()
    )


@job
def fleet_bronze_load(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Load raw staff, cities and shipments into bronze and return the combined staff from both systems."""
    return FleetLake(spark, source, workspace).run_layer("bronze")["staff"]


@job
def fleet_silver_staff(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish staff normalized for joins, with numeric ids and ages, consistent casing and a full name column."""
    return FleetLake(spark, source, workspace).build("silver/staff")


@job
def fleet_silver_geotag(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the deduplicated city coordinates lookup, with names in title case."""
    return FleetLake(spark, source, workspace).build("silver/geotag")


@job
def fleet_silver_shipments(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish shipments that have a valid weight, enriched with routes, calendar fields, flags, unit cost and tax."""
    return FleetLake(spark, source, workspace, run_date).build("silver/shipments")


@job
def fleet_gold_core(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    reuse_inputs: bool = False,
) -> DataFrame:
    """Publish staff-to-shipment assignments with shipment costs and masked names."""
    return FleetLake(spark, source, workspace).build("gold/core", reuse_inputs)


@job
def fleet_gold_wide(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    reuse_inputs: bool = False,
) -> DataFrame:
    """Publish the denormalized reporting table of staff at known hubs, with hub coordinates and shipments."""
    return FleetLake(spark, source, workspace).build("gold/wide", reuse_inputs)


@job
def fleet_gold_top_three(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    reuse_inputs: bool = False,
) -> DataFrame:
    """Publish the assignments with the three highest shipment costs per hub, including ties."""
    return FleetLake(spark, source, workspace).build("gold/top_three", reuse_inputs)


@job
def fleet_gold_driver_gaps(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the days between each driver's consecutive shipments to measure idle time."""
    gaps = gold.driver_gaps(
        silver.read_staff(spark, source), silver.read_shipments(spark, source)
    )
    return (workspace or Workspace.scratch(spark)).publish(gaps, "gold/driver_gaps")


@job
def fleet_gold_hub_costs(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    reuse_inputs: bool = False,
) -> DataFrame:
    """Publish the shipment cost per hub and the grand total."""
    return FleetLake(spark, source, workspace).build("gold/hub_costs", reuse_inputs)


@job
def fleet_gold_partition_by_hub(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    city: str = "New York",
) -> DataFrame:
    """Publish the wide table partitioned by hub and return the rows for `city`, scanning only its partition.

    Not every hub name is a valid directory name, so the table is partitioned by the derived column `hub_folder`.
    The `gold/hub_dashboard` view enables partition pruning for filters on the original hub column. The
    `partition_pruning` report compares the files scanned by the query with those in the whole table.
    """
    lake = FleetLake(spark, source, workspace)
    wide_df = lake.derive("gold/wide").withColumn(
        HUB_FOLDER, F.expr(build_partition_value_sql(gold.HUB_COLUMN))
    )
    table = lake.workspace.publish(
        wide_df, "gold/wide_by_hub", partition_by=[HUB_FOLDER]
    )
    # The predicate holds for every row. Spark substitutes the queried hub into it to infer a partition filter.
    spark.sql(
        f"CREATE OR REPLACE VIEW {lake.workspace.table_name('gold/hub_dashboard')} AS SELECT * EXCEPT ({HUB_FOLDER}) "
        f"FROM {lake.workspace.table_name('gold/wide_by_hub')} WHERE {HUB_FOLDER} = {build_partition_value_sql(gold.HUB_COLUMN)}"
    )
    city_df = lake.workspace.table("gold/hub_dashboard").filter(
        F.col(gold.HUB_COLUMN) == city
    )
    lake.workspace.report(
        "partition_pruning",
        {"city": city, **get_partition_pruning_stats(table, city_df)},
    )
    return silver.drop_load_timestamps(city_df)


@job
def fleet_seasonal_growth(
    spark: SparkSession, source: SourceLike, workspace: Workspace | None = None
) -> DataFrame:
    """Publish monthly and yearly shipment counts and costs, with year-over-year growth and each year's peak months.

    Yearly total rows have a null month. Growth is null when the prior-year value is missing or not positive.
    """
    lake = FleetLake(spark, source, workspace)
    return lake.workspace.publish(
        gold.seasonal_growth(lake.build("silver/shipments")), "gold/seasonal_growth"
    )
