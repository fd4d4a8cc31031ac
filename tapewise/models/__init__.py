"""Classifiers and text encoders.

Per-symbol models are stored as DataFrame rows: all symbols are fitted in one Spark job, and models are saved, loaded
and joined like any other table. Pooled models are trained on all symbols at once with MLlib.
"""
