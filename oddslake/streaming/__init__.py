"""Structured Streaming jobs. Each takes a store and its `Landed` inputs, and returns a writer ready to start.

No job drops late event-time data, and each produces the same tables regardless of micro-batch boundaries or
restarts. Order-dependent jobs receive their records through `ordering`.
"""
