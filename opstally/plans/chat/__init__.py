"""Batch jobs that process the socket server log."""
