"""Transformations from DataFrames to DataFrames. Topics and reports belong to the jobs.

Most only build a plan. Those that slice a window or size up a join also run a pass when called.
"""
