"""Batch jobs that apply operators to raw input and write the results to a store.

All jobs are idempotent: rerunning one on the same input, after a failure or a success, creates no duplicate rows.
"""
