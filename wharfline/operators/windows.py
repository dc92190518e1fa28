"""Skew-resistant window functions (row numbers, ranks, lag/lead, running totals) for groups of any size.

A standard window sorts each group in a single task, which fails when one customer or department accounts for a large
share of a table. Only regular groups therefore use a standard window. Hot groups are range-partitioned by group and
sort keys into equal partitions (*slices*), which splits each group into consecutive *segments*. Window functions run
on each segment, and the first and last rows of the segments determine the *carryover* values across partition
boundaries. There are fewer boundaries than partitions, so the carryovers are always small enough to broadcast. The
results are identical to those of a standard window.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wharfline.operators.joins import join_to_lookup
from wharfline.operators.skew import (
    HOT_KEY_MIN_ROWS,
    repartition_by_salted_range,
    split_hot_keys,
)
from wharfline.session import get_shuffle_partitions, create_small_dataframe
from wharfline.storage import materialize

# Maps column names to Spark sort functions, e.g. {"salary": F.desc, "age": F.asc_nulls_last}.
Ordering = Mapping[str, Callable[[str], Column]]


def add_global_row_number(
    df: DataFrame, order: Ordering, name: str, *, salt: Column | None = None
) -> DataFrame:
    """Add consecutive 1-based row numbers in global sort order, using one shuffle and no single-task sort.

    `salt` spreads tied rows across several tasks; see `wharfline.operators.skew.scan_position_salt`.
    """
    partitioned_df = _range_partition_with_id(
        df, _sort_columns(order), get_shuffle_partitions(df.sparkSession), salt
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*_sort_columns(order)).withColumn(
            name, _index_in_partition()
        )
    )
    partition_sizes = sorted(indexed_df.groupBy("_slice").count().collect())
    offsets = zip(
        (partition_id for partition_id, _ in partition_sizes),
        accumulate((size for _, size in partition_sizes), initial=1),
        strict=False,
    )
    joined_df = indexed_df.join(
        F.broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, "_slice int, _start bigint"
            )
        ),
        "_slice",
    )
    return joined_df.select(*df.columns, (F.col("_start") + F.col(name)).alias(name))


def with_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    analytics: Mapping[str, "Analytic"],
    *,
    tiebreak: Ordering | None = None,
    salt: Column | None = None,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys`. Null is treated like any other key value.

    Rows tied on `order` are peers and share the same rank and running sum. `tiebreak` orders peers for row-based
    functions. See `add_global_row_number` for `salt`. The input is read more than once, so `materialize` it first
    if it is expensive to compute.
    """
    group_window = Window.partitionBy(*keys)
    rows = group_window.orderBy(*_sort_columns({**order, **(tiebreak or {})}))
    peers = group_window.orderBy(*_sort_columns(order))
    regular_df, hot_df = (
        split_hot_keys(df, keys, hot_rows) if keys else (df.limit(0), df)
    )
    regular_result = regular_df.withColumns(
        {name: analytic.plain(rows, peers) for name, analytic in analytics.items()}
    )
    if hot_df is None:
        return regular_result
    hot_result = sliced_analytics(
        hot_df, keys, order, analytics, tiebreak=tiebreak, salt=salt
    )
    return regular_result.union(
        hot_result.withColumns(
            {
                name: F.col(name).cast(regular_result.schema[name].dataType)
                for name in analytics
            }
        )
    )


def sliced_analytics(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    analytics: Mapping[str, "Analytic"],
    *,
    tiebreak: Ordering | None = None,
    salt: Column | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Like `with_window_functions`, but treat every group as hot. Costs a second shuffle and a materialized copy."""
    slices = slices or get_shuffle_partitions(df.sparkSession)
    row_order = _sort_columns({**order, **(tiebreak or {})})
    segment_window = Window.partitionBy("_slice", *keys)
    rows = segment_window.orderBy(*row_order)
    peers = segment_window.orderBy(*_sort_columns(order))

    local_columns = {
        "_place": F.row_number().over(rows),
        "_is_last": F.lead(F.lit(True)).over(rows).isNull(),
    }
    for name, analytic in analytics.items():
        local_columns[name] = analytic.within(rows, peers)
    partitioned_df = _range_partition_with_id(
        df, [*keys, *row_order], slices, salt
    ).repartitionById(slices, "_slice")
    local_df = materialize(
        partitioned_df.withColumns(local_columns).withColumn(
            "_opens_slice", _index_in_partition() == 0
        )
    )
    local_df = local_df.withColumn("_peer", F.struct(*order))

    joined_df = join_to_lookup(
        local_df,
        F.broadcast(_compute_segment_carryovers(local_df, keys, analytics)),
        ["_slice", *keys],
        "left",
        match_nulls=True,
    )
    results = {
        name: analytic.finish(F.col(name), F.col("_carry")[name])
        for name, analytic in analytics.items()
    }
    return joined_df.select(
        *df.columns, *(result.alias(name) for name, result in results.items())
    )


class GroupSegments:
    """Expressions over a DataFrame with one row per segment.

    The `head` and `tail` structs hold each segment's first and last rows.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = keys
        self.in_order = Window.partitionBy(*keys).orderBy("_slice")
        self.earlier = self.in_order.rowsBetween(Window.unboundedPreceding, -1)
        self.size = F.col("tail._place")
        self.first_peer = F.col("head._peer")
        self.last_peer = F.col("tail._peer")

    def sum_before(self, value: Column) -> Column:
        return F.coalesce(F.sum(value).over(self.earlier), F.lit(0))

    def starts_among_peers(self) -> Column:
        """Return whether the boundary before this segment splits a peer group."""
        return F.lag(self.last_peer).over(self.in_order).eqNullSafe(self.first_peer)

    def ends_among_peers(self) -> Column:
        return F.lead(self.first_peer).over(self.in_order).eqNullSafe(self.last_peer)


class Analytic(ABC):
    """A window function evaluated in three phases: `within`, `carry` and `finish`.

    Rows also expose `_place` (the row number within the segment) and `_peer` (a struct of the sort keys).
    """

    def plain(self, rows: WindowSpec, peers: WindowSpec) -> Column:
        """Compute the result with a standard window, for a group that is not split."""
        return self.within(rows, peers)

    @abstractmethod
    def within(self, rows: WindowSpec, peers: WindowSpec) -> Column:
        """Compute a row's local result within its segment."""

    @abstractmethod
    def carry(self, head: Column, tail: Column, pieces: GroupSegments) -> Column:
        """Compute a segment's carryover from the `within` results of each segment's first and last rows."""

    @abstractmethod
    def finish(self, local: Column, carry: Column) -> Column:
        """Combine a row's local result with its carryover. `carry` is null if the group was not split."""


class RowNumber(Analytic):
    """The 1-based row number within the group, as a 64-bit integer."""

    def within(self, rows, peers):
        return F.row_number().over(rows).cast("bigint")

    def carry(self, head, tail, pieces):
        return pieces.sum_before(pieces.size)

    def finish(self, local, carry):
        return local + F.coalesce(carry, F.lit(0))


class DenseRank(Analytic):
    """Rank without gaps: one plus the number of preceding peer groups."""

    def within(self, rows, peers):
        return F.dense_rank().over(peers).cast("bigint")

    def carry(self, head, tail, pieces):
        double_counted = F.sum(pieces.starts_among_peers().cast("int")).over(
            pieces.in_order
        )
        return pieces.sum_before(tail) - double_counted

    def finish(self, local, carry):
        return local + F.coalesce(carry, F.lit(0))


class Rank(Analytic):
    """Rank with gaps: one plus the number of rows preceding the row's peer group."""

    def within(self, rows, peers):
        return F.rank().over(peers).cast("bigint")

    def carry(self, head, tail, pieces):
        offset = pieces.sum_before(pieces.size)
        continues_peer_group = pieces.starts_among_peers()
        last_new_rank = F.when((tail > 1) | ~continues_peer_group, offset + tail)
        inherited_rank = F.when(
            continues_peer_group, F.max(last_new_rank).over(pieces.earlier)
        )
        return F.struct(offset.alias("offset"), inherited_rank.alias("inherited"))

    def finish(self, local, carry):
        return F.coalesce(
            F.when(local == 1, carry.inherited), local + carry.offset, local
        )


@dataclass(frozen=True)
class RunningSum(Analytic):
    """The cumulative sum of a column, including the row's peers; null until the first non-null value."""

    column: str

    def within(self, rows, peers):
        return F.sum(self.column).over(peers)

    def carry(self, head, tail, pieces):
        # `head` is the sum of a segment's first peer group, so this totals that group over this and later segments.
        peer_suffix_sum = F.sum(head).over(
            Window.partitionBy(*pieces.keys, pieces.first_peer).orderBy(
                F.desc("_slice")
            )
        )
        return F.struct(
            F.sum(tail).over(pieces.earlier).alias("before"),
            F.when(
                pieces.ends_among_peers(), F.lead(peer_suffix_sum).over(pieces.in_order)
            ).alias("later_peers"),
            pieces.last_peer.alias("last_peer"),
        )

    def finish(self, local, carry):
        partial_sums = (
            carry.before,
            local,
            F.when(F.col("_peer") == carry.last_peer, carry.later_peers),
        )
        preceding_sum, local_sum, later_peers_sum = (
            F.coalesce(partial_sum, F.lit(0)) for partial_sum in partial_sums
        )
        return F.when(
            F.coalesce(*partial_sums).isNotNull(),
            preceding_sum + local_sum + later_peers_sum,
        )


@dataclass(frozen=True)
class First(Analytic):
    """A column's value in the group's first row, even if null."""

    column: str

    def within(self, rows, peers):
        return F.first(self.column).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def carry(self, head, tail, pieces):
        return F.struct(F.first(head).over(pieces.in_order).alias("value"))

    def finish(self, local, carry):
        return F.when(carry.isNull(), local).otherwise(carry.value)


@dataclass(frozen=True)
class Last(Analytic):
    """A column's value in the group's last row, even if null."""

    column: str

    def within(self, rows, peers):
        return F.last(self.column).over(_unbounded_window(rows))

    def carry(self, head, tail, pieces):
        return F.struct(
            F.last(tail).over(_unbounded_window(pieces.in_order)).alias("value")
        )

    def finish(self, local, carry):
        return F.when(carry.isNull(), local).otherwise(carry.value)


@dataclass(frozen=True)
class LagLead(Analytic):
    """A column's value `offset` rows later (earlier if negative). `default` applies only if that row does not exist."""

    column: str
    offset: int
    default: Any = None

    def plain(self, rows, peers):
        return F.lead(self.column, self.offset, self.default).over(rows)

    def within(self, rows, peers):
        """Collect the values from the current row to the offset row, stopping at the segment boundary."""
        shift_fn = F.lead if self.offset > 0 else F.lag
        values = [F.col(self.column)]
        segment_values = F.array(*values)
        for distance in range(1, abs(self.offset) + 1):
            values.append(shift_fn(self.column, distance).over(rows))
            segment_values = F.when(
                shift_fn(F.lit(True), distance).over(rows), F.array(*values)
            ).otherwise(segment_values)
        return segment_values

    def carry(self, head, tail, pieces):
        """Collect the values beyond the segment boundary, nearest first. Short segments may each supply only one."""
        if self.offset > 0:
            return F.flatten(
                F.collect_list(head).over(pieces.in_order.rowsBetween(1, self.offset))
            )
        return F.flatten(
            F.reverse(
                F.collect_list(tail).over(pieces.in_order.rowsBetween(self.offset, -1))
            )
        )

    def finish(self, local, carry):
        values = F.coalesce(F.concat(local, carry), local)
        distance = abs(self.offset)
        return F.when(F.size(values) > distance, F.get(values, distance)).otherwise(
            F.lit(self.default)
        )


def _sort_columns(order: Ordering) -> list[Column]:
    return [direction(name) for name, direction in order.items()]


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _range_partition_with_id(
    df: DataFrame, sort_exprs: Sequence[Column | str], slices: int, salt: Column | None
) -> DataFrame:
    return repartition_by_salted_range(df, sort_exprs, slices, salt).withColumn(
        "_slice", F.spark_partition_id()
    )


def _index_in_partition() -> Column:
    """Return the row's index within its partition, which Spark documents as the lower 33 bits of this ID."""
    return F.monotonically_increasing_id() % 2**33


def _compute_segment_carryovers(
    local_df: DataFrame, keys: Sequence[str], analytics: Mapping[str, Analytic]
) -> DataFrame:
    """Return one carryover row per segment of each group that contains a partition's first row.

    This covers every split group and yields at most two rows per partition.
    """
    boundary_rows = local_df.filter((F.col("_place") == 1) | F.col("_is_last"))
    if keys:
        boundary_rows = join_to_lookup(
            boundary_rows,
            F.broadcast(local_df.filter("_opens_slice").select(*keys)),
            keys,
            "semi",
            match_nulls=True,
        )
    boundary_struct = F.struct("_place", "_peer", *analytics)
    segments_df = boundary_rows.groupBy(*keys, "_slice").agg(
        F.min_by(boundary_struct, "_place").alias("head"),
        F.max_by(boundary_struct, "_place").alias("tail"),
    )
    segments = GroupSegments(keys)
    carryovers = (
        analytic.carry(F.col("head")[name], F.col("tail")[name], segments).alias(name)
        for name, analytic in analytics.items()
    )
    return segments_df.select(*keys, "_slice", F.struct(*carryovers).alias("_carry"))
