"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`flowsieve.llm.jobs` applies
them to the ``documents``, ``pages`` and ``benchmark`` tables of a folder.
Nothing outside this subpackage imports it.
"""
