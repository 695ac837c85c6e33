"""Training-data operators: quality, deduplication, scoring, formatting, packing.

Every operator takes and returns DataFrames and works on whole tables and
whole texts. Nothing else in the library imports this package.
"""
