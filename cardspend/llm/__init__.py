"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``) or vectors, and a
job of ``(spark, data_dir)`` that applies it to the stored table.
"""
