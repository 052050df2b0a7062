"""Readers and writers for raw tables, landed files, partitioned datasets and CSV exports."""
