"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``): filtering, de-duplication, decontamination,
tokenisation and sharding.  Nothing else in the library imports this package.
"""
