"""Reusable DataFrame transforms: aggregates, dimension joins, layouts, sequences, sketches."""
