"""Revision-aware gas balances on Apache Spark.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations.
``sources`` handles feed and file formats, and ``store`` manages keyed Parquet tables. ``jobs`` and
``streaming`` provide the batch and streaming jobs that keep a store up to date, and ``plans``
provides predefined queries over a folder of input tables.
"""

__version__ = "0.1.0"
