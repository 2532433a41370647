"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
:mod:`contrail.llm.jobs` applies them to the stored corpus tables.
"""
