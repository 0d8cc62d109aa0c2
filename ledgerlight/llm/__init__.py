"""Preparing text corpora for language-model training.

Deduplication, quality rules, secret and URL filters, web archives, tokenizing
and packing, each as a Spark job over a table of documents, embeddings or
pages. ``queries`` applies each of them to its whole table with production
settings; the other modules hold the operators with their general interfaces.
"""
