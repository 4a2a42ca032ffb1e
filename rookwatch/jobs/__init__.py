"""Batch jobs that read from input directories and write their results to an output directory."""
