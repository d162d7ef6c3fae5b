"""Column expressions for text normalisation, numeric parsing and CSV parsing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Possessive quantifiers prevent regex backtracking and recursion, regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf'\G,((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalise_text(text: Column) -> Column:
    """Normalise text for comparison by lowercasing it and trimming and collapsing whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{WHITE_SPACE}]+", " "))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept ``NaN``, ``4d`` and hex."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_digits(text: Column) -> Column:
    """Strip non-digits and cast to bigint (``10,000+`` becomes 10000). Return null on overflow or if no digits remain."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("bigint")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes.

    Unlike ``from_csv`` this needs no schema, so records with different headers can share a DataFrame.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD))


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a CSV record ends inside a quoted field and therefore continues on the next line."""
    return record.rlike(rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z')


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Fields that do not start with a quote are returned unchanged."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
