"""Structured Streaming versions of the jobs: checkpointed, idempotent per micro-batch."""
