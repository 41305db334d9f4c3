"""Ingestion of landed feed payloads into the raw tables."""
