"""Operators for preparing language-model training data: cleaning, deduplication, formatting, packing and scoring.

Nothing else in the library imports this subpackage, so it can be left out of an
installation. `queries` holds one job per operator over the stored tables.
"""
