"""Preparing language-model training data: search, sharding, filtering, scoring, tokenising.

Each module holds one operator with a general interface over DataFrames and a
job of ``(spark, data_dir)`` that applies it to a folder's whole tables.
"""
