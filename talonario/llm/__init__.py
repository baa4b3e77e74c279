"""Preparing text for language-model training: tokens, filters, extraction and duplicates.

Every operator takes DataFrames and returns DataFrames, and has a ``run_...`` job that applies it
to a folder of tables.
"""
