"""Spark jobs for periodic price surveys: incremental loading, quality gating,
deduplicated staging, a partitioned fact table, profiling and price analyses."""

__version__ = "0.1.0"
