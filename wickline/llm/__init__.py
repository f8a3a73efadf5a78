"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and packing.

A corpus is a DataFrame with an integer `doc_id` column, a `text` column and any additional columns. Operators that add
columns overwrite input columns of the same name and preserve all others. Nothing else in the library imports this
subpackage, so it is optional.
"""
