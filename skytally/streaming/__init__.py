"""Structured Streaming jobs that accept arbitrarily late readings and are idempotent when a batch is replayed."""
