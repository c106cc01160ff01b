"""Structured Streaming versions of the reports, restartable from a checkpoint."""
