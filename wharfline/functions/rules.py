"""Business rules shared by the DataFrame API and Spark SQL."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.numbers import build_cardinal_sql
from wharfline.functions.text import quoted


@dataclass(frozen=True)
class SqlRule:
    """A named SQL expression with `{parameter}` placeholders.

    Call it with column names to get a Column, or register it as a SQL function. Either way Spark inlines the
    expression, so rows never leave the JVM.
    """

    name: str
    parameters: Mapping[str, str]
    returns: str
    body: str

    def __call__(self, *columns: str) -> Column:
        return F.expr(self._applied_to(*columns)).cast(self.returns)

    def register(self, spark: SparkSession) -> None:
        """Register the rule as a temporary SQL function in this session."""
        signature = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.parameters.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(self.name)}({signature}) "
            f"RETURNS {self.returns} RETURN {self._applied_to(*self.parameters)}"
        )

    def _applied_to(self, *columns: str) -> str:
        return self.body.format_map(
            dict(zip(self.parameters, map(quoted, columns), strict=True))
        )


masked_name = SqlRule(
    "masked_name",
    {"name": "string"},
    "string",
    "CASE WHEN length({name}) < 3 THEN {name} ELSE left({name}, 2) || '****' || right({name}, 1) END",
)

bonus_rate = SqlRule(
    "bonus_rate",
    {"role": "string", "age": "int"},
    "decimal(10,2)",
    """CASE WHEN lower({role}) = 'driver' AND {age} > 50 THEN 0.15
            WHEN lower({role}) = 'driver' AND {age} < 30 THEN 0.05
            ELSE 0 END""",
)

age_category = SqlRule(
    "age_category",
    {"age": "int"},
    "string",
    "CASE WHEN {age} < 18 THEN 'minor' WHEN {age} <= 55 THEN 'midage' WHEN {age} > 55 THEN 'senior' END",
)

shopper_age_group = SqlRule(
    "shopper_age_group",
    {"age": "int"},
    "string",
    """CASE WHEN {age} IS NULL THEN 'Unknown'
            WHEN {age} < 20 THEN 'Teenager'
            WHEN {age} <= 35 THEN 'Young Adults'
            WHEN {age} <= 50 THEN 'Adults'
            ELSE 'Senior' END""",
)

revenue_tier = SqlRule(
    "revenue_tier",
    {"revenue": "decimal(28,2)"},
    "string",
    "CASE WHEN {revenue} >= 5000 THEN 'High Value' WHEN {revenue} >= 1000 THEN 'Mid Value' ELSE 'Low Value' END",
)

number_from_text = SqlRule(
    "number_from_text", {"text": "string"}, "bigint", build_cardinal_sql("{text}")
)

RULES = (
    masked_name,
    bonus_rate,
    age_category,
    shopper_age_group,
    revenue_tier,
    number_from_text,
)


def register_rules(spark: SparkSession, *rules: SqlRule) -> None:
    """Register the given rules (all rules by default) as temporary SQL functions."""
    for rule in rules or RULES:
        rule.register(spark)


def register_python_rule(
    spark: SparkSession,
    name: str,
    function: Callable[..., Any],
    return_type: str = "string",
) -> Callable[..., Column]:
    """Register an Arrow-optimized Python UDF for a rule that SQL cannot express, and return it for use on columns."""
    return spark.udf.register(name, F.udf(function, return_type, useArrow=True))
