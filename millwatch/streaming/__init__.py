"""Structured Streaming versions of ingestion and the live dashboard figures."""
