"""Group aggregates, top-N per group, and subtotals, all built on map-side partial aggregation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfline.operators.joins import join_to_lookup
from wharfline.storage import materialize


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never needs a whole group in one task.

    The aggregates are materialized, so Spark knows their size when it plans the join and shuffles the rows only if
    there are too many groups to broadcast.
    """
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_to_lookup(df, materialize(aggregated_df), keys, match_nulls=True)


def sum_over_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    measures: Mapping[str, Column],
    *,
    fact_groups: Sequence[Column | str] = (),
    dimension_groups: Sequence[Column | str] = (),
) -> DataFrame:
    """Sum or count fact columns over an inner join with a dimension, without producing the row-level join.

    Both sides are pre-aggregated by join key, and each key's sums are multiplied by its dimension row count. A hot
    key therefore contributes only a few rows to the join, and duplicate keys cause no row explosion.
    """
    non_key_groups = [
        group
        for group in fact_groups
        if not (isinstance(group, str) and group == join_key)
    ]
    partial_df = facts.groupBy(join_key, *non_key_groups).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    dimension_counts_df = dimension.groupBy(join_key, *dimension_groups).agg(
        F.count("*").alias("_copies")
    )
    group_columns = [
        *facts.select(*fact_groups).columns,
        *dimension.select(*dimension_groups).columns,
    ]
    totals = (
        F.sum(F.col(name) * F.col("_copies"))
        .cast(partial_df.schema[name].dataType)
        .alias(name)
        for name in measures
    )
    return (
        partial_df.join(dimension_counts_df, join_key)
        .groupBy(*group_columns)
        .agg(*totals)
    )


def top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: int,
    name: str = "rank",
    direction: Callable[[str], Column] = F.desc,
) -> DataFrame:
    """Return the rows with one of the top `ranks` distinct values in their group, along with their dense rank.

    A top-ranked row in its group is also top-ranked within its input partition, so one pass finds the candidates and
    only those are shuffled. Their distinct values are then ranked and joined back, so neither a large group nor a
    large number of ties ends up in a single task.
    """

    def filter_top_ranks(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*partition_keys).orderBy(direction(column))
        )
        return input_df.withColumn(name, rank).filter(F.col(name) <= ranks)

    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    candidates_df = materialize(
        filter_top_ranks(tagged_df, *keys, "_origin").drop("_origin", name)
    )
    top_values_df = filter_top_ranks(
        candidates_df.select(*keys, column).distinct(), *keys
    )
    return join_to_lookup(
        candidates_df, top_values_df, [*keys, column], match_nulls=True
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, name: str = "position"
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1. Each task emits only its local top `limit` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(name), "*")
    )


def compute_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    *,
    cube: bool = False,
) -> DataFrame:
    """Compute sums or counts per combination of keys, with subtotals and a grand total.

    Subtotals roll up in key order, or cover every subset of the keys with `cube`. `level` is the grouping id, which
    distinguishes subtotals from actual nulls: one bit per rolled-up key, with the last key least significant.
    Subtotals are computed from the finest-grained aggregates, so input rows are not duplicated for each level.
    """
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    grouped = aggregated_df.cube(*keys) if cube else aggregated_df.rollup(*keys)
    totals = (
        F.sum(name).cast(aggregated_df.schema[name].dataType).alias(name)
        for name in measures
    )
    return grouped.agg(F.grouping_id().cast("int").alias("level"), *totals).select(
        "level", *keys, *measures
    )
