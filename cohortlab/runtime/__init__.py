"""Shared job utilities: session setup, working directories, size checks and skew-safe joins."""
