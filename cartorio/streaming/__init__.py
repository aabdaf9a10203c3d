"""Structured Streaming jobs that incrementally update the registry as new data arrives."""
