"""Relational building blocks: scans in arrival order, windows, joins, state."""
