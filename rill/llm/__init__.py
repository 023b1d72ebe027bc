"""Corpus preparation for language-model training: filters, deduplication, tokenizing, packing, search.

Every operator takes DataFrames and returns DataFrames.  Text is handled as UTF-8 bytes in Arrow
batches, so the Python side works on whole batches with numpy and never on single rows.
"""
