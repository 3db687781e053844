"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface: DataFrames in,
DataFrames out. ``queries`` applies them with production settings to the
tables of a folder.

Rows are identified by their id together with a hash of their text, so an id
that is NULL or repeated never mixes up two texts. Rows that repeat both id
and text count as one document and all get that document's result.
"""
