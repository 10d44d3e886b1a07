"""Structured Streaming jobs: the inbox drain as a restartable stream, and
running summaries over the append-only staging table and run log."""
