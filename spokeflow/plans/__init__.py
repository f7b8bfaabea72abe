"""Batch jobs that run the operators and write their results to a warehouse."""
