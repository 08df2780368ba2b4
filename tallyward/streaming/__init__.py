"""Structured Streaming jobs that incrementally update stored results as entries arrive.

Each job module provides a job class that runs on any stream, and a function taking `(spark, data_dir)` that
replays the stored input tables through it. The batch queries in `sql/` define the expected result of each replay.
"""
