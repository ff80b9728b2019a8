"""Reusable DataFrame operators: filters, joins, aggregates, orderings, sessions, graphs, sketches."""
