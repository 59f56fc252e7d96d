"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface, and a function of
``(spark, data_dir)`` that applies it to a whole table of a data folder.
Nothing else in the library imports this subpackage.
"""
