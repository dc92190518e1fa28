"""Data skew handling: hot key detection and salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.operators.joins import join_to_lookup
from wharfline.session import get_shuffle_partitions

# Below this size, processing a group in one task is faster than distributing it.
HOT_KEY_MIN_ROWS = 50_000
_SAMPLE_FRACTION = 0.01


def repartition_by_salted_range(
    df: DataFrame,
    order: Sequence[Column | str],
    num_partitions: int,
    salt: Column | None = None,
) -> DataFrame:
    """Range-partition rows into similarly sized partitions, using a salt to split heavily repeated sort keys.

    The salt must be deterministic across task retries, so it cannot be random. It defaults to the input partition
    ID, which is also safe after a shuffle but cannot split duplicates within a single input partition.
    """
    salted_df = df.withColumn("_salt", F.spark_partition_id() if salt is None else salt)
    return salted_df.repartitionByRange(num_partitions, *order, "_salt").drop("_salt")


def scan_position_salt() -> Column:
    """Return a salt that is unique per row. Only safe for rows read from files with no intervening shuffle."""
    return F.monotonically_increasing_id()


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular-key and hot-key DataFrames; the latter is `None` if there are no hot keys.

    Hot keys are the most frequent keys with roughly `min_rows` rows or more, capped at the shuffle partition count.
    The cap bounds the broadcast key list, and no group it excludes can exceed the average partition size. Counts
    are estimated from a sample, which only affects how keys are classified: every row is in exactly one output.
    """
    spark = df.sparkSession
    sample_counts = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    candidate_keys = sample_counts.filter(
        F.col("_rows") >= min_rows * _SAMPLE_FRACTION
    ).orderBy(F.desc("_rows"))
    hot_keys_arrow = (
        candidate_keys.limit(get_shuffle_partitions(spark)).drop("_rows").toArrow()
    )
    if not hot_keys_arrow.num_rows:
        return df, None
    hot_keys = F.broadcast(
        spark.createDataFrame(hot_keys_arrow, df.select(*keys).schema)
    )
    return join_to_lookup(df, hot_keys, keys, "anti", match_nulls=True), join_to_lookup(
        df, hot_keys, keys, "semi", match_nulls=True
    )
