"""Batch jobs that process the billing ledger."""
