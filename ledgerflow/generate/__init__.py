"""Synthetic accounts and transactions, generated on executors from repeatable draws."""
