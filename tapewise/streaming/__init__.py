"""Structured Streaming jobs that incrementally update saved tables.

Corrections can arrive months late and must still be applied, so no job uses a watermark to drop late data. Each
reuses the batch operators on only the keys affected by a micro-batch, and produces the same table as a batch run.
"""
