"""Operators that prepare training text at scale: deduplication, filtering, scoring and packing.

Each module holds one operator with a general interface and one query function that takes
``(spark, data_dir)``, applies the operator to its whole table and returns a DataFrame.
Nothing else in the library imports this subpackage.
"""
