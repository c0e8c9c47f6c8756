"""Structured Streaming versions of ingest, cleaning and the stage funnel."""
