"""Streaming ingestion jobs that process each landing zone file exactly once and resume from checkpoints."""
