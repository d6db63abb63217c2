"""Operators for preparing text corpora: tokenising, near-copy detection, quality, safety and sharding.

Each module holds one operator as a DataFrame function with its own general
interface, and next to it the job ``(spark, base) -> DataFrame`` that applies
it to a whole table and returns a digest per row.
"""
