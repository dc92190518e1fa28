"""PySpark jobs and reusable components for data ingestion, cleansing, reporting and table updates."""

from wharfline.sources.jdbc import DatabaseTable
from wharfline.sources.tables import Source
from wharfline.workspace import Workspace

__all__ = ["DatabaseTable", "Source", "Workspace"]
