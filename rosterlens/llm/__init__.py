"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take documents with a ``doc_id``
and a ``text``, either of which may be null. Ids need not be unique, and other columns are ignored
or passed through, regardless of their names.
"""
