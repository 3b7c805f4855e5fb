"""Shared test utilities: synthetic tables, row-by-row reference implementations of the jobs, and result comparison helpers."""
