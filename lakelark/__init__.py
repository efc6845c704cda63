"""lakelark: a Spark-native batch ELT and analytics library.

It lands dated snapshots of a relational sales source and a paged JSON shop
API, loads them into a warehouse incrementally by high-water mark, builds a
star schema with revenue marts and ranked reports, and validates the results
with not-null, uniqueness and referential checks.  Every job is expressed as
DataFrame transformations so Catalyst and AQE plan the physical execution.
"""

__version__ = "0.1.0"
