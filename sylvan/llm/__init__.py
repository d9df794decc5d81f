"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; :mod:`sylvan.llm.jobs` applies them to the
``documents``, ``pages``, ``labels`` and ``benchmark`` tables.  Nothing else in
the library imports this package.
"""
