"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`revlens.llm.queries` binds them to the tables of a folder. Text is read
in Arrow batches and handled as flat NumPy arrays of UTF-8 bytes
(:mod:`revlens.llm.textblocks`), so the work per document is a few passes over
its bytes and never a Python loop over its words.
"""
