"""Spark-native curation of community event listings.

Stored web pages, calendar files and JSON feeds become one event table that is
normalized, deduplicated, labelled, scored by a linear text classifier,
enriched with price status, tags, venues and images, and published once.
Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
