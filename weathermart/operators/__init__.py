"""DataFrame transformations.

Operators never modify stored tables. Most are lazy; those that reuse an intermediate result or need its size
eagerly materialise it to scratch storage.
"""
