"""Row-level update, delete and merge logic, independent of the storage layer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.functions.text import quoted
from wharfline.operators.joins import join_to_lookup, without_partner
from wharfline.operators.quality import holds

ACTION = "_action"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging (upserting) a source into a target. Unmatched source rows are always inserted.

    `update` lists the columns to update from the source on a match (all by default). `update_when` restricts
    updates with a SQL condition on `target.<column>` and `source.<column>`. `delete_missing` also deletes target
    rows that are not matched by the source. Null keys never match.
    """

    keys: Sequence[str]
    update: Sequence[str] | None = None
    update_when: str = "true"
    delete_missing: bool = False


def update_rows(
    df: DataFrame, condition: str | Column, assignments: Mapping[str, str | Column]
) -> DataFrame:
    """Update columns where the condition is true. Expressions use the original row, and column types are preserved."""

    def build_update_expr(name: str, value: str | Column) -> Column:
        value = F.expr(value) if isinstance(value, str) else value
        return F.when(holds(condition), value.cast(df.schema[name].dataType)).otherwise(
            F.col(quoted(name))
        )

    return df.withColumns(
        {name: build_update_expr(name, value) for name, value in assignments.items()}
    )


def delete_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Drop the rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~holds(condition))


def compute_merge_actions(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the row-level result of a merge, with the target's columns and `_action`.

    The action is `inserted`, `updated`, `deleted`, `kept`, or `conflict` for a key that is duplicated in the
    source. The source must have exactly the target's columns.
    """
    return merge_prepared_source(
        target, prepare_merge_source(source, target.columns, rule), rule
    )


def prepare_merge_source(
    source: DataFrame, target_columns: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Validate the source and return its merge keys, the row as a `source` struct, and the rows per key as `_offers`.

    Aggregating the source to one row per key detects conflicts and prevents skew from heavily duplicated keys. Rows
    with a null key are all kept and bypass the shuffle.
    """
    if unknown_columns := [
        name
        for name in (*rule.keys, *(rule.update or ()))
        if name not in target_columns
    ]:
        raise ValueError(f"the target has no column {', '.join(unknown_columns)}")
    if mismatched_columns := {name.lower() for name in source.columns} ^ {
        name.lower() for name in target_columns
    }:
        raise ValueError(
            f"only one of source and target has the column {', '.join(sorted(mismatched_columns))}"
        )
    row = F.struct(*map(quoted, target_columns))
    has_null_key = reduce(or_, map(F.isnull, rule.keys))
    deduplicated_df = (
        source.filter(~has_null_key)
        .groupBy(*rule.keys)
        .agg(F.first(row).alias("source"), F.count("*").alias("_offers"))
    )
    return deduplicated_df.union(
        source.filter(has_null_key).select(*rule.keys, row, F.lit(1))
    )


def merge_prepared_source(
    target: DataFrame, prepared_source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Like `compute_merge_actions`, but takes the output of `prepare_merge_source`.

    Uses a left join and an anti join instead of a full outer join, which Spark can neither broadcast nor split
    when the target has a skewed key.
    """
    target_struct_df = target.select(
        *rule.keys, F.struct(*map(quoted, target.columns)).alias("target")
    )
    joined_df = join_to_lookup(
        target_struct_df, prepared_source, rule.keys, "left"
    ).unionByName(without_partner(prepared_source, target, rule.keys), True)
    action = (
        F.when(F.col("_offers") > 1, "conflict")
        .when(F.isnull("target"), "inserted")
        .when(F.isnull("source"), "deleted" if rule.delete_missing else "kept")
        .when(F.expr(rule.update_when), "updated")
        .otherwise("kept")
    )

    def merge_column(name: str) -> Column:
        actions = (
            ["inserted", "updated"]
            if rule.update is None or name in rule.update
            else ["inserted"]
        )
        return (
            F.when(F.col(ACTION).isin(actions), F.col("source")[name])
            .otherwise(F.col("target")[name])
            .alias(name)
        )

    return joined_df.withColumn(ACTION, action).select(
        *map(merge_column, target.columns), ACTION
    )
