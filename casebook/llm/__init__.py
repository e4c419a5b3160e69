"""Corpus preprocessing for language-model training: scoring, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer `doc_id` and a string `text`. All of them treat null text
as empty and return no rows for empty input. Operators that add columns overwrite input columns of the
same name and pass all others through; the rest read only their documented columns.
"""
