"""Batch jobs that read from one directory and write their results to another."""
