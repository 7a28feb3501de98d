"""Operators that prepare training data from raw text: filtering, scanning, deduplication, tokenisation and sharding.

Documents are DataFrames with a BIGINT ``doc_id`` and a STRING ``text``. Unless documented otherwise, each operator
processes the full text, treats null text as empty, returns one row per input row (so none for an empty table), and
passes extra columns through. An input column with the same name as an output column is overwritten.
"""
