"""Transformations and models that take DataFrames and return DataFrames.

Ids may be numeric or strings throughout. Every sort uses an id as its final tie-breaker, so results
do not depend on input order or partitioning.
"""
