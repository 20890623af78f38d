"""Batch jobs that each read their input, apply operators and write their outputs to a directory."""
