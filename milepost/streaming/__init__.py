"""Restartable Structured Streaming jobs. Each writes every result row exactly once."""
