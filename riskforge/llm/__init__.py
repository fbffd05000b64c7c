"""Operators for preparing language-model training data from a corpus of documents.

Every operator takes DataFrames and returns a DataFrame. Per-document work runs inside Spark tasks on Arrow
batches; Spark does all grouping, joining and shuffling. ``queries`` applies each operator to the tables of a
data folder.
"""
