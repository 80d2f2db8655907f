"""Cohort study stages, their reports, and the entry point that runs them."""
