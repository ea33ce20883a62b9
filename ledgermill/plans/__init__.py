"""Batch jobs that chain operators and commit their results to a store."""
