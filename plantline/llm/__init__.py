"""Preparation of training text: filters, duplicates, mixing, tokens, search and layout.

Nothing outside this package imports it.  ``reports`` holds ready-to-run jobs taking
``(spark, base_dir)``; every other module holds one operator on DataFrames.
"""
