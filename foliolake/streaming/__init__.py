"""Structured Streaming jobs that incrementally update lakehouse tables as files arrive."""
