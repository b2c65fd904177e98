"""Schemas and parsers for the raw feeds: changes, entries, requests, export items and review decisions."""
