"""Structured Streaming forms of the jobs: checkpointed state, idempotent batch writes."""
