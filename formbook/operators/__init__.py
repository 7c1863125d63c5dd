"""Relational operators that handle skewed keys."""
