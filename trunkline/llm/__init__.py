"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; :mod:`trunkline.llm.jobs`
applies them to the landed tables and returns digest columns.
"""
