"""Readers and writers: stored tables, appended run records, search logs."""
