"""Batch operators: archive, relational, keyed tables, cells, search and objects."""
