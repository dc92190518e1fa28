"""Incremental loading with Structured Streaming: restartable sinks and CSV ingestion that handles schema drift."""
