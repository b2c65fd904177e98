"""Batch analyses of the feeds, grouped by subject."""
