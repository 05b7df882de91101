"""Readers for the shop's inputs, and storage for tables, models and logs on a shared file system."""
