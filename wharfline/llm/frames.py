"""Column expressions and DataFrame transformations shared by the corpus operators. All run inside the JVM."""

import string
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wharfline.operators.joins import join_to_lookup
from wharfline.storage import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 16 << 20


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(doc_id: str, n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for a null id."""
    return (F.crc32(F.col(doc_id).cast("string")) % n_folds).eqNullSafe(1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in an array lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing existing columns with the same names.

    The struct passes through a generator so that the optimiser cannot inline it into every use and downstream filter.
    """
    temp_name = get_unused_column_name(df, "_fields")
    exploded = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return (
        exploded.drop(*exploded.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def stage_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    staged = materialize(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return staged, observation.get


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join to a lookup table with few rows per key. Lookup columns replace columns with the same names.

    The lookup's size is measured first. Up to `BROADCAST_BYTES` it is broadcast to avoid shuffling `rows`. A larger
    lookup uses a shuffle join in which Spark splits skewed keys.
    """
    staged, metrics = stage_with_metrics(
        lookup, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    right = F.broadcast(staged) if (metrics["size"] or 0) <= BROADCAST_BYTES else staged
    return join_to_lookup(
        rows.drop(*(name for name in lookup.columns if name not in keys)),
        right,
        keys,
        how,
        match_nulls=True,
    )
