"""Readers for the raw tables, and the extracts that the features take as input."""
