"""Parts and canonical forms of URLs, in built-in expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.llm.expressions import let

_URL_PARTS = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that track a visitor and do not select a page.
_TRACKING_PARAM = r"(?i)\A(?:utm_\w+|gclid|fbclid|msclkid)(?:=|\z)"

_PERCENT_ESCAPE = r"%\p{XDigit}{2}"
# The escapes of letters, digits and -._~, which mean the same as the characters (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE = r"\A%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter left alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case. Empty for null or without ``://``."""
    return ascii_lower(_extract_url_part(url, 2))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``. Empty for null or without ``://``."""
    return _extract_url_part(url, 3)


def canonicalize_url(url: Column) -> Column:
    """One key for the spellings of an address, as web archives use it; null if the URL has no host.

    It drops http and https with their default ports, a user name, ``www.``, the fragment, tracking parameters and
    dot segments, writes percent escapes in one way and sorts the query. The case of the path, a slash at its end and
    the escaping of a delimiter do count.
    """
    return let(_normalize_percent_encoding(url), _build_url_key)


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode the needless escapes and write the others in upper case. A stray ``%`` stays."""

    def uniform(piece: Column) -> Column:
        escape = F.upper(F.substring(piece, 1, 3))
        rest = F.substr(piece, F.lit(4))
        decoded = F.unhex(F.substring(piece, 2, 2)).cast("string")
        start = F.when(escape.rlike(_UNRESERVED_ESCAPE), decoded).otherwise(escape)
        return F.when(
            piece.rlike(rf"\A{_PERCENT_ESCAPE}"), F.concat(start, rest)
        ).otherwise(piece)

    pieces = F.split(url, f"(?={_PERCENT_ESCAPE})")
    return F.when(
        url.contains("%"), F.array_join(F.transform(pieces, uniform), "")
    ).otherwise(url)


def _build_url_key(url: Column) -> Column:
    scheme = ascii_lower(F.trim(_extract_url_part(url, 1)))
    default_port = (
        F.when(scheme == "http", r":80\z")
        .when(scheme == "https", r":443\z")
        .otherwise(r":\z")
    )
    host = F.regexp_replace(
        F.regexp_replace(extract_host(url), default_port, F.lit("")),
        r"\A(?:.*@)?(?:www\.)?|\.\z",
        "",
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, 4), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM),
    )
    address = F.concat(
        F.when(scheme.isin("http", "https"), "").otherwise(
            F.concat(scheme, F.lit("://"))
        ),
        F.nullif(host, F.lit("")),
        _remove_dot_segments(extract_path(url)),
    )
    return F.concat(
        address,
        F.regexp_replace(
            F.array_join(F.sort_array(parameters), "&"), r"(?s)\A(?=.)", "?"
        ),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """The absolute URL that a link on the page at ``base`` leads to."""
    origin = F.concat(
        _extract_url_part(base, 1), F.lit("://"), _extract_url_part(base, 2)
    )
    folder = F.coalesce(
        F.nullif(F.regexp_extract(extract_path(base), r"(?s)\A.*/", 0), F.lit("")),
        F.lit("/"),
    )
    start = (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(
            reference.startswith("//"), F.concat(_extract_url_part(base, 1), F.lit(":"))
        )
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.concat(origin, extract_path(base)))
        .when(
            reference.startswith("#") | (reference == ""),
            F.substring_index(base, "#", 1),
        )
        .otherwise(F.concat(origin, folder))
    )
    return F.concat(start, reference)


def _extract_url_part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, number)


def _remove_dot_segments(path: Column) -> Column:
    def step(done: Column, segment: Column) -> Column:
        parent = F.regexp_extract(done, r"(?s)\A(.*)/", 1)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", done)
            .otherwise(F.concat(done, F.lit("/"), segment))
        )

    def cleaned(own: Column) -> Column:
        segments = F.split(
            F.substr(F.regexp_replace(own, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
        )
        return F.when(
            own.contains("/.") | (own == ""), F.aggregate(segments, F.lit(""), step)
        ).otherwise(own)

    return let(path, cleaned)
