"""Test that plain Spark SQL queries return the same results as the skew-optimized jobs."""

import pytest

from tests.support import assert_rows_equal, collect_rows
from wharfline.plans.registry import all_jobs
from wharfline.sql import run_sql

REFERENCE_SQL = {
    "retail_orphan_invoices": """
        SELECT customer_id, count(*) FROM retail_invoices i
        WHERE NOT EXISTS (SELECT 1 FROM retail_customers c WHERE c.customer_id = i.customer_id) GROUP BY 1""",
    "retail_customer_tiers": """
        SELECT *, revenue_tier(revenue) FROM (
            SELECT customer_id, sum(price * quantity) AS revenue
            FROM retail_invoices JOIN retail_customers USING (customer_id) GROUP BY 1)""",
    "retail_top_customers": """
        SELECT customer_id, sum(price * quantity), sum(price), sum(quantity)
        FROM retail_invoices JOIN retail_customers USING (customer_id) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5""",
    "crew_initial_copy": """
        SELECT * EXCEPT (extract_no) FROM crew_extracts
        WHERE extract_no = (SELECT min(extract_no) FROM crew_extracts)""",
    "employee_manager_lookup": """
        SELECT e.eid, e.ename, nvl2(m.ename, m.ename, 'level-1'), e.dept
        FROM employees m RIGHT JOIN employees e ON e.mid = m.eid""",
    "customer_key_violations": """
        SELECT custid, count(*), count(DISTINCT struct(fname, lname, age, profession)) FROM cust_master
        GROUP BY custid HAVING count(*) > 1 OR custid IS NULL""",
    "staff_id_overlap": """
        WITH old AS (SELECT shipment_id FROM staff_legacy WHERE shipment_id IS NOT NULL),
             new AS (SELECT string(shipment_id) FROM staff_modern WHERE shipment_id IS NOT NULL)
        SELECT *, 'both' FROM (TABLE old INTERSECT TABLE new)
        UNION SELECT *, 'legacy_only' FROM (TABLE old EXCEPT TABLE new)
        UNION SELECT *, 'modern_only' FROM (TABLE new EXCEPT TABLE old)""",
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_spark_sql_matches_job_output(spark, awkward_tables, name):
    assert_rows_equal(
        run_sql(spark, awkward_tables, REFERENCE_SQL[name]),
        all_jobs()[name](spark, awkward_tables),
    )


def test_run_sql_creates_populates_and_inspects_tables(
    spark, sample_tables, workspace, tmp_path
):
    (tmp_path / "wanted.csv").write_text("Pilot|2\nActor|x\n")
    sql_params = {"table": workspace.table_name("chosen")}
    partitions_df = run_sql(
        spark,
        sample_tables,
        f"""CREATE OR REPLACE TEMP VIEW wanted (profession string, priority int)
            USING csv OPTIONS (path '{tmp_path}', sep '|', mode 'DROPMALFORMED')""",
        """CREATE TABLE IDENTIFIER(:table) USING parquet PARTITIONED BY (profession) AS
           SELECT custid, profession FROM cust_master
           WHERE profession IN (SELECT profession FROM wanted WHERE priority BETWEEN 1 AND 3)""",
        f"""INSERT INTO IDENTIFIER(:table)
            SELECT custid, 'None' FROM parquet.`{sample_tables}/cust_master.parquet` WHERE profession IS NULL""",
        "SHOW PARTITIONS IDENTIFIER(:table)",
        parameters=sql_params,
    )
    assert collect_rows(partitions_df) == [("profession=None",), ("profession=Pilot",)]
