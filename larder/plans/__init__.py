"""Batch jobs that process data from the landing folder through to the gold tables."""
