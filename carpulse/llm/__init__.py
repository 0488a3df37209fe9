"""Operators that prepare web text for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``
under one data root.
"""
