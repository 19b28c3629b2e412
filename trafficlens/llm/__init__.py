"""Preparing text and vectors for language-model training: filters, near-duplicate
search, extraction, mixing and tokenizing, each as a Spark job over whole tables.

Operators read only the columns they name, so further columns, whatever their names,
never clash with a result.
"""
