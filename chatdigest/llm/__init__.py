"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors) and the
job that applies it to a folder of tables.  Operators take the names of the id
and text columns and read no others, so extra columns never clash.  A null
text counts as an empty one unless the operator says otherwise.
"""
