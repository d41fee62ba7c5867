"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames with `doc_id` and `text` columns. Each row is treated as one document, even
if its id is null or duplicated. Operators that add columns overwrite existing columns of the same
name and preserve the rest. No other part of the library depends on this package.
"""
