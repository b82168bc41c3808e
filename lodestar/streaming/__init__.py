"""Structured Streaming jobs: incremental, restartable ingestion of extract files."""
