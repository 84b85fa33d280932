"""Operators for preparing language-model training data.

Each module holds one operator as a function of DataFrames: language identification,
near-duplicate joins, repeated-passage search, benchmark decontamination, quality scores,
corpus language modelling, token counts, sequence packing, sharding and exact vector search.
``jobs`` applies each of them to the corpus tables of a folder.
"""
