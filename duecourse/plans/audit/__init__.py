"""Data profiling and quality audits of the raw, unmodified source tables."""
