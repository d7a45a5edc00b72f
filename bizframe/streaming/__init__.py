"""Structured Streaming jobs: append-only, checkpointed, restartable without duplicates."""
