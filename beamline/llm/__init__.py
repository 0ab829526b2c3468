"""Operators for preparing text and embeddings as training data.

Each operator is a plain function from DataFrames to a DataFrame with its own
general interface; ``jobs`` applies them to the tables of one folder.  Models
and tokenizer files are read once on the driver and travel to the tasks, so
executors need no local copy.
"""
