"""Batch jobs that read from and write to caller-specified locations."""
