"""Batch jobs that combine operators with reads and atomic writes. Each job is safe to rerun after an interruption."""
