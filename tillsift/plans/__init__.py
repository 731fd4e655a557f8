"""Batch jobs that follow the write-audit-publish pattern."""
