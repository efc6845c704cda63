"""End-to-end query plans: each public job takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the lake tables, one Parquet dataset per table.
"""
