"""Operators that prepare training text: deduplication, filtering, archives,
search, sharding, packing and token files.

Nothing else in the library imports this subpackage.
"""
