"""Preparing text for language-model training: duplicates, language, mixing, tokens, search.

Each module holds one operator on a table of documents (or vectors). ``jobs`` applies
them to the stored tables.
"""
