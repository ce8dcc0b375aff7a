"""Batch jobs: functions that take a SparkSession and a data directory and return a DataFrame.

A ``.sql`` file next to a job is an independent reference implementation in DuckDB SQL.
"""
