"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame, and a
query function ``(spark, folder)`` that runs it over the corpus tables of a folder.
"""
