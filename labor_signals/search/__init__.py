"""Batch headline search that runs a table of requests against a table-backed index."""
