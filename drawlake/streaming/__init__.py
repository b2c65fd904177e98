"""Stateful streaming jobs that incrementally update tables and alerts from the feeds."""
