"""Batch jobs that modify a warehouse: the refresh pipeline, its stages and related maintenance."""
