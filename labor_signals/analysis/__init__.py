"""Analyses built on the data marts.

Each module provides DataFrame transformations that accept either persisted or computed marts.
`queries` runs them against a data directory.
"""
