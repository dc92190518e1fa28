"""Defaults for the audit parameters. No job's output depends on the system clock, so runs are reproducible."""

from datetime import UTC, date, datetime

RUN_DATE = date(2026, 1, 1)
RUN_USER = "etl_user"

# Timestamps for a table's first four commits and for its maintenance run.
COMMIT_TIMES = tuple(datetime(2026, 1, day, tzinfo=UTC) for day in (1, 2, 3, 12))
MAINTENANCE_TIME = datetime(2026, 1, 15, tzinfo=UTC)
