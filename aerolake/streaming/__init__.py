"""Structured Streaming jobs: file auto-ingest and running aggregates with checkpointed state."""
