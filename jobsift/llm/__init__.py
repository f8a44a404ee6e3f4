"""Preparing text corpora for language-model training, one module per operation.

Every operation takes and returns DataFrames.  Functions named ``*_table``
take ``(spark, tables_dir)``, run an operation over a whole table of that
folder and return a digest of its result, one row per document, page or query.
"""
