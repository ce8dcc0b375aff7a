"""Batch jobs that process frames delivered by a message broker."""
