"""Batch jobs that keep stored datasets up to date. Each is safe to interrupt and rerun."""
