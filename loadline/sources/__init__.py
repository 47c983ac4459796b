"""Typed scans of raw feeds, extraction of stored pages and responses, and sinks."""
