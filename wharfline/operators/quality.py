"""Named data-quality rules. A rule is a condition that must be true; null counts as a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps rule names to conditions, given as SQL strings or Column expressions.
Expectations = Mapping[str, str | Column]


class ExpectationError(ValueError):
    """Raised when rows violate required rules. `violations` maps each failed rule to its failing row count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{row_count} rows break the rule {rule}"
                for rule, row_count in violations.items()
            )
        )
        self.violations = dict(violations)


def holds(condition: str | Column) -> Column:
    """Evaluate a condition as a boolean column, treating null as false."""
    return (F.expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
        True
    )


def flag_expectations(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Add a boolean column named after each rule, keeping all rows. Supports streaming DataFrames."""
    return df.withColumns(
        {name: holds(condition) for name, condition in expectations.items()}
    )


def drop_violations(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Keep only the rows that pass every rule. Supports streaming DataFrames."""
    for condition in expectations.values():
        df = df.filter(condition)
    return df


def count_expectations(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return one row per rule with its `passed_rows` and `failed_rows` counts, computed in a single pass."""

    def build_rule_counts(name: str, condition: str | Column) -> Column:
        passed_count = F.count_if(holds(condition))
        return F.struct(
            F.lit(name).alias("rule"),
            passed_count.alias("passed_rows"),
            (F.count("*") - passed_count).alias("failed_rows"),
        )

    rule_counts = F.array(
        *(
            build_rule_counts(name, condition)
            for name, condition in expectations.items()
        )
    )
    return df.agg(rule_counts.alias("outcomes")).select(F.inline("outcomes"))


def require_expectations(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return the DataFrame if all rows pass every rule; otherwise raise `ExpectationError`."""
    violations = (
        count_expectations(df, expectations)
        .filter("failed_rows > 0")
        .select("rule", "failed_rows")
        .collect()
    )
    if violations:
        raise ExpectationError(dict(violations))
    return df
