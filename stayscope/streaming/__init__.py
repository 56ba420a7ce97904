"""Structured Streaming jobs that keep bronze, marts and histories current as files arrive."""
