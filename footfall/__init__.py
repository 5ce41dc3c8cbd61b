"""Clickstream analytics for online shops on Apache Spark.

``sources`` reads and writes data, ``functions`` builds column expressions, ``operators`` provides
DataFrame transformations, ``plans`` and ``streaming`` compose them into jobs, and ``queries``
runs standalone queries against a directory of input tables.
"""

__version__ = "0.1.0"
