"""Structured Streaming versions of the pipelines, restartable from their checkpoints."""
