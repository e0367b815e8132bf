"""Operators for preparing language-model training data.

Each module holds one operator over tables of documents, pages, conversations
or embeddings; ``queries`` applies them to whole tables. Nothing outside this
subpackage imports it.
"""
