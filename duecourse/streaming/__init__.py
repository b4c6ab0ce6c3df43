"""Structured Streaming jobs that incrementally update tables to match the batch job results.

The jobs do not use watermarks, because records can arrive months late and must still be processed.
Results are independent of arrival order and micro-batch boundaries.
"""
