"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and reads only the columns it
names, so further columns of the input may carry any name.
"""
