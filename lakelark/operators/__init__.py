"""Reusable DataFrame operators: joins, top-k, checks, incremental filters."""
