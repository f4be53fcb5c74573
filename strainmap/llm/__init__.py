"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator; :mod:`strainmap.llm.jobs` applies them to a folder
of Parquet tables.
"""
