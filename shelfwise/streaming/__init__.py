"""Structured Streaming jobs that incrementally update warehouse tables from reviews, clicks and prompts.

The jobs do not use watermarks, so late-arriving data is always processed.
"""
