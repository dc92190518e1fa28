"""Skew-resistant joins for data in which one key, or null, accounts for a large share of the rows.

Adaptive query execution (AQE) broadcasts a side that is small at runtime and splits skewed partitions in other
joins. It cannot split a full outer join, or a join where one side comes directly from an aggregation on the join
key. These functions restructure such joins so that AQE can split them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.session import get_shuffle_partitions
from wharfline.storage import materialize


def join_to_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, using an `inner`, `left`, `semi` or `anti` join.

    Join keys always use null-safe equality. This forces a separate shuffle for an aggregated lookup, which lets
    Spark split a hot key. Unless `match_nulls` is set, null keys are dropped from the lookup and never match.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"unsupported join type {how!r}; choose from inner, left, semi, anti"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = (
        lookup if match_nulls else lookup.dropna(subset=list(keys))
    ).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(aliased_lookup, join_conditions, how).drop(*aliases.values())


def with_partner(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other` (semi join). Duplicate keys in `other` do not duplicate rows."""
    return join_to_lookup(rows, other.select(*keys).distinct(), keys, "semi")


def without_partner(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is null or missing from `other` (anti join)."""
    return join_to_lookup(rows, other.select(*keys).distinct(), keys, "anti")


def with_match_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`."""
    existing_keys = other.select(*keys, F.lit(True).alias(flag_col)).distinct()
    return join_to_lookup(rows, existing_keys, keys, "left").fillna(False, [flag_col])


def count_co_occurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    event_col: str,
    member_col: str,
    tile_size: int = 256,
) -> DataFrame:
    """Count the distinct events shared by each co-occurring pair of members, ignoring rows with null keys or members.

    Returns `group_cols`, `first` and `second` (in ascending order) and the count, `occasions`. Only members of the
    same event are paired. Events with up to `tile_size` rows are paired within one task. Larger events are split
    into square tiles distributed across tasks, so no task's workload grows quadratically with event size.
    """
    event_keys = [*group_cols, event_col]
    valid_df = df.select(*event_keys, member_col).dropna()
    hot_keys = materialize(
        valid_df.groupBy(*event_keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > tile_size)
    )
    if hot_keys.isEmpty():
        pairs = _generate_pairs_by_explode(valid_df, event_keys, member_col)
    else:
        regular_df, hot_df = (
            join_to_lookup(valid_df, hot_keys, event_keys, how)
            for how in ("anti", "semi")
        )
        pairs = _generate_pairs_by_explode(
            regular_df, event_keys, member_col
        ).unionByName(
            _generate_pairs_by_tiled_join(hot_df, event_keys, member_col, tile_size)
        )
    return (
        pairs.filter("first < second")
        .groupBy(*group_cols, "first", "second")
        .agg(F.count("*").alias("occasions"))
    )


def cross_join_summaries(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Cross join two summaries to produce one row per cell of a matrix report.

    Intended for aggregated inputs, since the result is their Cartesian product. The join is tiled, so neither
    side is broadcast and the output is spread evenly across tasks.
    """
    tiles_per_axis = F.lit(2 * round(get_shuffle_partitions(rows.sparkSession) ** 0.5))
    left = _salt_and_replicate(rows, tiles_per_axis, rows.columns, "_row", "_column")
    right = _salt_and_replicate(
        columns, tiles_per_axis, columns.columns, "_column", "_row"
    )
    return _join_tiles(left, right, [])


def _generate_pairs_by_explode(
    rows: DataFrame, event_keys: Sequence[str], member_col: str
) -> DataFrame:
    member_sets = (
        rows.groupBy(*event_keys)
        .agg(F.collect_set(member_col).alias("_team"))
        .filter(F.size("_team") > 1)
    )
    return (
        member_sets.withColumn("first", F.explode("_team"))
        .withColumn("second", F.explode("_team"))
        .drop("_team")
    )


def _generate_pairs_by_tiled_join(
    rows: DataFrame, event_keys: Sequence[str], member_col: str, tile_size: int
) -> DataFrame:
    members = rows.distinct()
    with_tile_counts = join_to_lookup(
        members,
        members.groupBy(*event_keys).agg(
            F.ceil(F.count("*") / tile_size).alias("_tiles")
        ),
        event_keys,
    )
    left = _salt_and_replicate(
        with_tile_counts, F.col("_tiles"), [member_col], "_row", "_column"
    ).withColumnRenamed(member_col, "first")
    right = _salt_and_replicate(
        with_tile_counts, F.col("_tiles"), [member_col], "_column", "_row"
    ).withColumnRenamed(member_col, "second")
    return _join_tiles(left.drop("_tiles"), right.drop("_tiles"), event_keys)


def _salt_and_replicate(
    df: DataFrame,
    tiles_per_axis: Column,
    hash_cols: Sequence[str],
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    """Hash each row to one tile index in `salt_col` and replicate it for every tile index in `replica_col`."""
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(*hash_cols), tiles_per_axis))
    return salted_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0).cast("bigint"), tiles_per_axis - 1))
    )


def _join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions with small input but large join output.
    join_keys = [*keys, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")
