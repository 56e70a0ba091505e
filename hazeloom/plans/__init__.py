"""Batch jobs. Each takes inputs and storage locations, writes its output tables and returns a run summary."""
