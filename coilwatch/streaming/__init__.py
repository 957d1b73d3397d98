"""Structured Streaming jobs that update stored tables incrementally and can be stopped and resumed.

Given an ``inbox`` directory, a job processes the new Parquet files in it, and keeps polling if
``every`` is set. Without one, it replays its input table from the data directory in micro-batches.
"""
