"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface and a thin job of
``(spark, data_dir)`` that applies it to a folder of tables.  Nothing outside
this package imports it.
"""
