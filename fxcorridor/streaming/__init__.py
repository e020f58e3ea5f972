"""Structured Streaming versions of the reports: sources, sinks and jobs."""
