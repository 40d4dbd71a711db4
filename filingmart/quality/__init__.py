"""Data quality checks, repairs and profiling for the feeds and fact tables."""
