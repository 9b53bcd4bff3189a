"""Structured Streaming jobs: topic sources, idempotent keyed sinks and the
scoring, label, de-duplication, join and monitoring streams."""
