"""Retail analytics and product recommendations on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and models,
``sources`` readers and table storage, ``plans`` the batch jobs, ``streaming`` the streaming
jobs, and ``queries`` predefined reports over a directory of shop tables.
"""

__version__ = "0.1.0"
