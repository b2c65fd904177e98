"""Operators that turn raw pages and documents into training data for language models.

All operators follow three conventions. Unused input columns pass through unchanged. An added column
overwrites any input column of the same name. Empty input produces an empty result with the same output schema.
"""
