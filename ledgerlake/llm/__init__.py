"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies
them to the tables of one folder. Work on texts runs in Arrow batches inside Spark tasks,
everything that relates documents to each other is a Spark join, aggregate or sort.
"""
