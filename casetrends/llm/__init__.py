"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
:mod:`casetrends.llm.queries` applies them to the corpus tables.
"""
