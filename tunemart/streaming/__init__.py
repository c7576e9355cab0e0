"""Structured Streaming jobs that update tables as event files arrive."""
