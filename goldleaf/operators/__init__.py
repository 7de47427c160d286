"""Reusable DataFrame operators: deduplication, validation and gates, schema
evolution, statistics, comparisons and enrichment.  Each takes and returns
DataFrames and leaves physical planning to Catalyst."""
