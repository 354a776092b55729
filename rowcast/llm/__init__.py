"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a `text` column and, where documents must be
identified, an integer `doc_id`. Unless documented otherwise, null text is treated as empty, rows
are processed independently (including duplicates), other columns pass through, and output columns
overwrite input columns of the same name.
"""
