"""Batch jobs: entry points that take paths and settings, and write their results."""
