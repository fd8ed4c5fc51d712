"""Batch jobs that run operators and write their outputs. No job overwrites an existing folder."""
