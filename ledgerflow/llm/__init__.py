"""Operators for preparing text corpora: de-duplication, filtering, search and scoring."""
