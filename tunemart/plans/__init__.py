"""Batch jobs that chain operators, run data quality gates and write the output tables."""
