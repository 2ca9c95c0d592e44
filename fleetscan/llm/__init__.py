"""Preparing text corpora for model training: filtering, deduplication, extraction, mixing.

Every operator takes DataFrames and returns DataFrames. Functions that end in
``_query`` read ``<table>.parquet`` from a folder and apply one operator to the
whole table.
"""
