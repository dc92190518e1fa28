"""Employee reporting hierarchy and personal details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.dates import to_date_key, parse_date
from wharfline.operators.hierarchy import find_roots
from wharfline.operators.joins import join_to_lookup
from wharfline.operators.windows import DenseRank, RunningSum, with_window_functions
from wharfline.plans.registry import job
from wharfline.sources.tables import SourceLike, read_source
from wharfline.storage import materialize

NO_MANAGER = "level-1"

# Birth date formats used by the source and expected by downstream systems, respectively.
BIRTH_DATE_PATTERN = "MMyyyydd"
BIRTH_TEXT_PATTERN = "MMM/dd/yyyy"


@job
def employee_manager_lookup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each employee with their manager's name, defaulting to `level-1` if no name is found."""
    employees = read_source(spark, source, "employees")
    managers = employees.select(
        F.col("eid").alias("mid"), F.col("ename").alias("manager")
    )
    joined = employees.join(managers, "mid", "left").fillna(NO_MANAGER, ["manager"])
    return joined.select("eid", "ename", "manager", "dept")


@job
def employee_reporting_chain(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find each employee's root manager and depth in the reporting hierarchy, and flag chains that contain a cycle."""
    return find_roots(read_source(spark, source, "employees"), "eid", "mid").select(
        "eid",
        F.col("root").alias("top_eid"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("in_loop"),
    )


@job
def employee_age_ranks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the company-wide rank and dense rank by descending age, for succession planning.

    Ranks are derived from the row counts per age, which avoids a global sort of the employee rows.
    """
    employees = read_source(spark, source, "employees").select("eid", "dept", "age")
    window_functions = {
        "as_old_or_older": RunningSum("count"),
        "age_level": DenseRank(),
    }
    age_counts = with_window_functions(
        employees.groupBy("age").count(),
        [],
        {"age": F.desc_nulls_last},
        window_functions,
    )
    ranks = age_counts.selectExpr(
        "age", "as_old_or_older - count + 1 AS age_rank", "age_level"
    )
    return join_to_lookup(employees, materialize(ranks), ["age"], match_nulls=True)


@job
def employee_profile_flatten(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flatten the two favourite subjects, the address and the maths mark into top-level columns for flat-file tools."""
    return read_source(spark, source, "employees").select(
        "eid",
        "ename",
        F.concat(F.get("subjects", 0), F.lit(" "), F.get("subjects", 1)).alias(
            "fav_subjects"
        ),
        "address.*",
        F.try_element_at("marks", F.lit("maths")).alias("maths_mark"),
    )


@job
def employee_dob_reformat(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Parse `MMyyyydd` birth dates and return each as a date, a formatted string and a numeric date key."""
    birth_date = parse_date("dob", BIRTH_DATE_PATTERN).alias("birth_date")
    parsed = read_source(spark, source, "employees").select("eid", birth_date)
    return parsed.withColumns(
        {
            "birth_text": F.date_format("birth_date", BIRTH_TEXT_PATTERN),
            "birth_key": to_date_key("birth_date"),
        }
    )
