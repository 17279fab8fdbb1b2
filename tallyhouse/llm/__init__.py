"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text``
column. Nothing else in the library imports this package.
"""
