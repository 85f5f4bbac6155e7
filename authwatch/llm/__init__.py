"""Preparation of text corpora for language-model training.

Operators over documents, web pages and conversations: quality rules, exact,
near and line deduplication, main-text extraction, source mixing, packing,
token files, sharding and tool-call linking. ``jobs`` applies them to a folder
of tables. Nothing else in the library depends on this subpackage.
"""
