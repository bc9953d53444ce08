"""Incremental maintenance of the production fact and the well dimension."""
