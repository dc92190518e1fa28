"""Null handling, deduplication, surrogate keys and audit columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.functions.text import quoted


@dataclass(frozen=True)
class NullPolicy:
    """Policy for dropping rows where `any` or `all` of `columns` (all columns by default) are null.

    If set, `minimum` overrides `how` and drops rows with fewer than that many non-null values.
    """

    how: str = "any"
    columns: Sequence[str] = ()
    minimum: int | None = None

    def __post_init__(self) -> None:
        if self.how not in ("any", "all"):
            raise ValueError(f"unknown rule {self.how!r}; choose from any, all")

    def keeps(self, df: DataFrame) -> Column:
        """Return the filter condition for the rows that this policy keeps."""
        columns = self.columns or df.columns
        non_null_count = reduce(
            add, (F.isnotnull(quoted(name)).cast("int") for name in columns)
        )
        if self.minimum is not None:
            return non_null_count >= self.minimum
        return non_null_count >= (len(columns) if self.how == "any" else 1)


def compare_null_policies(
    df: DataFrame, policies: Mapping[str, NullPolicy], label_column: str = "policy"
) -> DataFrame:
    """Return each row once per policy that keeps it, labelled with the policy name, in a single scan."""
    policy_labels = F.array(
        *(F.when(policy.keeps(df), label) for label, policy in policies.items())
    )
    return df.select(F.explode(policy_labels).alias(label_column), "*").dropna(
        subset=[label_column]
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    prefer_highest: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the highest `prefer_highest` values per key. Nulls sort lowest, and null keys compare equal.

    The remaining columns break ties, so the result is deterministic. `count_as` names an optional column for each
    key's input row count. Partial aggregation means each task emits one row per key, even for hot keys.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *prefer_highest)]
    max_row = F.max(F.struct(*map(quoted, (*prefer_highest, *tiebreakers)))).alias(
        "_best"
    )
    aggregated_df = df.groupBy(*keys).agg(max_row, F.count("*").alias("_rows"))
    columns = [
        F.col(name) if name in keys else F.col("_best")[name].alias(name)
        for name in df.columns
    ]
    return (
        aggregated_df.select(*columns, F.col("_rows").alias(count_as))
        if count_as
        else aggregated_df.select(*columns)
    )


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Prepend a unique, non-negative surrogate key without a shuffle. Save the result before other tables reference it.

    The keys have gaps. For consecutive keys, see `wharfline.operators.windows.add_global_row_number`.
    """
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def with_constants(df: DataFrame, **values: Any) -> DataFrame:
    """Add literal columns, such as the run date and the user."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    return df.replace("", None)
