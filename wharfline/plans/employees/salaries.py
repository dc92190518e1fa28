"""Salary analytics by department. Department sizes may be skewed, so no department is sorted in a single task."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.aggregates import (
    compute_subtotals,
    top_ranked,
    with_group_aggregates,
)
from wharfline.operators.sets import union_with_source_label
from wharfline.operators.windows import (
    DenseRank,
    Rank,
    RowNumber,
    with_window_functions,
)
from wharfline.plans.registry import job
from wharfline.session import run_concurrently
from wharfline.sources.tables import SourceLike, read_source


@job
def employee_salary_ranks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute salary rank, dense rank and row number per department. Row number ties go to the younger employee."""
    employees = read_source(spark, source, "employees").select(
        "eid", "dept", "salary", "age"
    )
    rank_functions = {
        "salary_rank": Rank(),
        "salary_level": DenseRank(),
        "position": RowNumber(),
    }
    ranked = with_window_functions(
        employees,
        ["dept"],
        {"salary": F.desc_nulls_last},
        rank_functions,
        tiebreak={"age": F.asc, "eid": F.asc},
    )
    return ranked.withColumns(
        {name: F.col(name).cast("int") for name in rank_functions}
    )


@job
def employee_nth_salary(
    spark: SparkSession, source: SourceLike, *, n: int = 2
) -> DataFrame:
    """Return the employees with the n-th highest or n-th lowest distinct salary in their department."""
    employees = read_source(spark, source, "employees").select(
        "eid", "ename", "dept", "salary"
    )
    with_salary = employees.filter(F.isnotnull("salary"))
    ranking_tasks = [
        partial(top_ranked, with_salary, ["dept"], "salary", n, "rank", direction)
        for direction in (F.desc, F.asc)
    ]
    highest, lowest = run_concurrently(spark, ranking_tasks)
    return (
        union_with_source_label({"highest": highest, "lowest": lowest}, "side")
        .filter(F.col("rank") == n)
        .drop("rank")
    )


@job
def employee_dept_comparison(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Add the department's minimum, maximum, total and mean salary, and compare each salary with the mean."""
    employees = read_source(spark, source, "employees").select("eid", "dept", "salary")
    salary = F.col("salary").cast("decimal(19,0)")
    salary_sum = F.col("payroll")
    salary_count = F.col("paid")
    aggregates = {
        "min_salary": F.min("salary"),
        "max_salary": F.max("salary"),
        "payroll": F.sum(salary),
        "paid": F.count("salary"),
    }
    # Cross-multiply to compare with the exact mean and avoid floating-point rounding errors.
    scaled_diff = salary * salary_count - salary_sum
    return with_group_aggregates(employees, ["dept"], aggregates).select(
        *employees.columns,
        "min_salary",
        "max_salary",
        salary_sum.try_cast("bigint").alias("sum_salary"),
        F.try_divide(salary_sum.cast("double"), salary_count).alias("avg_salary"),
        F.when(scaled_diff > 0, "higher")
        .when(scaled_diff < 0, "lower")
        .when(scaled_diff == 0, "equal")
        .alias("versus_avg"),
    )


@job
def employee_salary_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up employee count and total salary by department and age (level 0), by department (1) and overall (2).

    A sum that overflows bigint is null.
    """
    aggregates = {
        "employee_count": F.count("*"),
        "total_salary": F.sum(F.col("salary").cast("decimal(19,0)")),
    }
    totals = compute_subtotals(
        read_source(spark, source, "employees"), ["dept", "age"], aggregates
    )
    return totals.withColumns(
        {
            "level": F.bit_count("level"),
            "total_salary": F.col("total_salary").try_cast("bigint"),
        }
    )
