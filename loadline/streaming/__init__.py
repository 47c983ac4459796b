"""Structured Streaming jobs that share their definitions with the batch jobs."""
