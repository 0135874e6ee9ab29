"""Batch jobs that turn employee data into stored tables, report documents and models."""
