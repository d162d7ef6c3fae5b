"""Operators that turn a web corpus into training data: filtering, deduplication, tokenization and packing.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- Every input row gets a result, even if its ``doc_id`` is null or duplicated. Null IDs sort last.
- Extra columns never affect the result. When passed through, they are overwritten by output columns of the same name.
- Words are byte sequences split on ASCII whitespace, with A-Z lowercased, and are identified by 64-bit hashes.

Nothing else in the library imports this package.
"""
