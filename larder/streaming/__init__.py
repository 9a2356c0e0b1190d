"""Structured Streaming jobs that update the tables as new data arrives."""
