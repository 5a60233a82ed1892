"""Structured Streaming jobs that incrementally update histories and reports as polls arrive."""
