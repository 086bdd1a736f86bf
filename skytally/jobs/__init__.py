"""Batch jobs that connect operators to outputs and handle rejects, validation and restarts."""
