"""Preparing text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text``,
``source``, further columns).  Functions named ``*_report`` take a session and
the folder holding the tables and return one row per document or piece.
"""
