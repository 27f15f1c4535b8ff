"""Preparing text corpora for language-model training: cleaning, de-duplication, scoring, packing.

Each module holds one operator over DataFrames and the job that applies it to
the landed tables. Nothing else in the library imports this package.
"""
