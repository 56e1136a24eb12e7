"""Structured Streaming over landing folders: exactly-once ingestion and running totals."""
