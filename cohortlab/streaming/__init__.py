"""Structured Streaming jobs that incrementally update tables from files, records and predictions."""
