"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to the tables in a corpus directory.
Columns added by an operator overwrite input columns of the same name. All other columns pass through unchanged.
"""
