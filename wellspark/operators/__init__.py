"""Relational building blocks: keys, series reshaping, dimensions and integrity checks."""
