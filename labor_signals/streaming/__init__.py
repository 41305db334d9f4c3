"""Incremental Structured Streaming jobs that process new data since their last run, then stop."""
