"""Readers for study inputs and storage for matrices, models and reports."""
