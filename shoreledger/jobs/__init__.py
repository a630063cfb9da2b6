"""Batch jobs that execute the plans, write output folders and update the store."""
