"""Prepare text corpora for language model training: extract, filter, deduplicate, tokenize, pack.

Document operators expect ``doc_id`` and ``text`` columns. Null text is treated as empty, and each
text is processed in full. An operator either adds columns, overwriting any with the same name, or
returns a DataFrame with its own schema and ignores any extra input columns.
"""
