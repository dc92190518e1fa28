"""Registry for looking up jobs and their SQL definitions by name."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all plan modules and return the registered jobs, keyed and sorted by name."""
    package = importlib.import_module(__package__)
    for module in pkgutil.walk_packages(package.__path__, f"{__package__}."):
        importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the SQL file paths for jobs and their shared subqueries, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_definition(name: str) -> str:
    """Return a self-contained DuckDB query over the source tables, inlining `{{other}}` references as subqueries."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_definition(match[1])})", template
    )
