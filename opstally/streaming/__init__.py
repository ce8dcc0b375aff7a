"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run and returns the stored result.
Its checkpoint is stored in its ``output`` folder; rerun it with the same folder to resume.
A ``.sql`` file next to a job is an independent DuckDB reference query for the final result.
"""
