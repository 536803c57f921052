"""Operators that prepare training text: language, quality, toxicity, duplicates, leaks, tokens, search and shards.

Nothing else in the library imports this package.
"""
