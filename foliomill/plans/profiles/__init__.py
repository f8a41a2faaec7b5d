"""Data profiling summaries and samples for exploratory analysis."""
