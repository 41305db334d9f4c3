"""Storage layer: persists results as Parquet folders on storage shared across the cluster."""
