"""Data profiling, validation rules and audits for source data and loaded tables."""
