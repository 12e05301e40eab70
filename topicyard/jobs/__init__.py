"""Batch jobs that connect operators to topic stores and report tables."""
