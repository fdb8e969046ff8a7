"""Preparing text for language-model training: filtering, deduplication, redaction, formatting and packing.

Every operator takes and returns Spark DataFrames. ``queries`` applies each one
to the standard corpus tables of a folder.
"""
