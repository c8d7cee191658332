"""Streaming ingestion and triggers."""
