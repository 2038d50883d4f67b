"""Reusable DataFrame -> DataFrame operators: predicates, keyed aggregates, ranking, joins."""
