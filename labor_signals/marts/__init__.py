"""The published tables: cleaned views of the raw tables, and the twelve marts built on them."""
