"""Structured Streaming jobs for live matching, form ingestion, monitoring and summary tables."""
