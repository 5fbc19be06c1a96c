"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames with an integer ``doc_id`` and a
``text`` column; extra columns are ignored.  ``reports`` holds the runnable
jobs over a folder of tables.
"""
