"""Structured Streaming jobs that update tables incrementally as new feed files arrive."""
