"""Spark jobs that transform raw retail transaction feeds into validated, segmented tables."""
