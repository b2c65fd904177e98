"""Readers for stored tables, incoming files and live streams."""
