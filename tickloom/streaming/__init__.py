"""Structured Streaming jobs that incrementally update stored tables.

Price corrections can arrive years late, so no job drops rows by watermark. Micro-batch merges are
idempotent and order-independent, so replaying a batch after a restart is safe.
"""
