"""Readers for the lake tables and the external sources."""
