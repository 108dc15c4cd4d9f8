"""Structured Streaming jobs that incrementally update a warehouse as trip files arrive."""
