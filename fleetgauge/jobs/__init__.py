"""Batch jobs that read and write stored tables. Each is safe to retry after a failure."""
