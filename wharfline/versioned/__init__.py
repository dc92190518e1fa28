"""Mutable Parquet tables with time travel.

`table` manages the version history, `changes` implements update, delete, merge and restore, `batches` and `incremental`
handle backfills and change data capture, `upkeep` covers compaction, clustering, clones and retention, and `commands`
provides the CLI. All row processing runs as ordinary Spark jobs.
"""
