"""Structured Streaming jobs that keep Silver and Gold current as files arrive."""
