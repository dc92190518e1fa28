"""Readers for the crew table's numbered extracts, each of which is a full point-in-time snapshot.

Landed extracts are already numbered. Each read of a live database produces a new extract.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.session import as_schema
from wharfline.sources.jdbc import DatabaseTable
from wharfline.sources.tables import SCHEMAS, SourceLike, read_source

CrewSource = SourceLike | DatabaseTable

EXTRACT_FIELDS = SCHEMAS["crew_extracts"]


def read_extract(
    spark: SparkSession, source: CrewSource, extract_no: int | None
) -> DataFrame:
    """Read the given landed extract, or the current database rows tagged with `extract_no`."""
    if isinstance(source, DatabaseTable):
        return (
            source.read(spark)
            .withColumn("extract_no", F.lit(extract_no))
            .to(as_schema(EXTRACT_FIELDS))
        )
    return read_source(spark, source, "crew_extracts").filter(
        F.col("extract_no") == extract_no
    )


def list_extract_numbers_after(
    spark: SparkSession, source: CrewSource, last_extract_no: int | None
) -> Iterator[int]:
    """Return the extract numbers after `last_extract_no` in ascending order, or all of them if it is `None`."""
    if isinstance(source, DatabaseTable):
        return iter([(last_extract_no or 0) + 1])
    extract_numbers_df = read_source(spark, source, "crew_extracts").select(
        "extract_no"
    )
    pending_df = (
        extract_numbers_df
        if last_extract_no is None
        else extract_numbers_df.filter(F.col("extract_no") > last_extract_no)
    )
    return (extract_no for (extract_no,) in sorted(pending_df.distinct().collect()))
