"""Structured Streaming forms of touch ingestion and daily volumes."""
