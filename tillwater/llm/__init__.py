"""Text corpus preparation for language model training: filtering, deduplication and encoding.

Operators take a DataFrame with a `text` column, plus a `doc_id` if they compare documents.
Operators that add columns preserve all rows and other columns, and overwrite any existing column
with the same name.
"""
