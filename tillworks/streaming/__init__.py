"""Structured Streaming jobs that incrementally update warehouse tables as feed files arrive."""
