"""Batch jobs that define and refresh the warehouse tables."""
