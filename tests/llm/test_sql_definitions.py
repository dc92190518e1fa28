"""Tests that corpus jobs with a reference SQL query match its results on the sample tables."""

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_rows_equal
from wharfline.llm.jobs import JOBS, get_reference_sql


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(spark, larger_tables, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{larger_tables}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(get_reference_sql(job)))
    actual = job(spark, larger_tables).toArrow()
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
