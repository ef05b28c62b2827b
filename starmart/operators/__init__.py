"""Cleaning rules, deduplication, joins and modelling of the star schema."""
