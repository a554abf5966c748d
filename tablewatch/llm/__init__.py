"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors); the
thin queries over a folder of tables are in :mod:`tablewatch.llm.jobs`.
"""
