"""Predefined batch jobs.

Each job takes `(spark, data_dir)`, where `data_dir` holds the input tables (see `sources.tables`), and
returns a DataFrame. Jobs that write datasets also take `output_dir`, which defaults to a scratch
directory. If a job has a SQL equivalent, it is in `sql/<job>.sql`, and the tests compare the two results.
"""
