"""Operators that turn raw pages and documents into training data for language models.

Nothing else in swathkit depends on this subpackage. ``queries`` applies each operator to its stored table.
"""
