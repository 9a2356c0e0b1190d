"""Readers and writers: landing folders, stored tables, CSV exports and scratch space."""
