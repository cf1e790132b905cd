"""Batch jobs and reports.

Each module provides two interfaces: functions over DataFrames or folders, for use in
your own jobs, and ``run_*(spark, data_dir)`` entry points that apply them to a folder of
input tables (see ``shoptrail.sources.tables``).
"""
