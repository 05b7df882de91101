"""Batch jobs that combine operators and write tables and models to a warehouse."""
