"""Composed jobs and the named queries built on them."""
