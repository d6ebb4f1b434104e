"""Preparing text corpora for language-model training: cleaning, scoring, mixing and sharding.

Each operator takes a DataFrame and reads only the columns it needs, so further columns never
clash with its own, and returns results by ``doc_id`` (or the key of its table).  The function at
the end of each module applies the operator to a folder of tables with production parameters.
"""
