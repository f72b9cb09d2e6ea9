"""Structured Streaming jobs that maintain tables incrementally.

Results are independent of arrival order, micro-batch boundaries and restarts.
For that reason no job uses a watermark: rows that arrive weeks late are still processed.
"""
