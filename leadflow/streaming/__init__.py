"""Structured Streaming versions of the daily cost and stage-change summaries."""
