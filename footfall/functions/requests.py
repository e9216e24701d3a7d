"""Column expressions for parsing HTTP request and response fields."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower, has_word_count, nth_word

DEFAULT_SITE = "https://www.site.example"
ASSET_SECTION = "static"


class RequestParts(NamedTuple):
    http_method: Column
    uri: Column
    http_version: Column


def parse_request(request: Column) -> RequestParts:
    """Parse method, URI and version; all null unless there are exactly three space-split tokens.

    Trailing spaces are ignored. Leading and consecutive spaces produce empty tokens, which count.
    """
    is_valid = has_word_count(F.rtrim(request), 3)
    return RequestParts(*[F.when(is_valid, nth_word(request, n)) for n in (1, 2, 3)])


def request_path(request: Column) -> Column:
    """Return the URI without its query string, with no URL decoding or case normalization."""
    return _strip_query_string(parse_request(request).uri)


def is_asset(path: Column) -> Column:
    """Check whether a path refers to a static asset, such as a stylesheet, script or image."""
    return path.startswith(f"/{ASSET_SECTION}/")


def section(path: Column) -> Column:
    """Return the first path segment, or null if the path is not absolute."""
    return F.when(
        path.startswith("/"), F.substring_index(F.substr(path, F.lit(2)), "/", 1)
    )


def referer_host(referer: Column) -> Column:
    """Return the lowercased host, ``(direct)`` for no referer, or ``(other)`` if unparseable."""
    host = ascii_lower(F.regexp_extract(referer, r"(?i)\Ahttps?://([^/:?#]*)", 1))
    return (
        F.when(host != "", host)
        .when(is_direct(referer), "(direct)")
        .otherwise("(other)")
    )


def is_direct(referer: Column) -> Column:
    return referer.isin("", "-")


def referring_path(referer: Column, site_url: str) -> Column:
    """Return the path of an internal referer under ``site_url``, or null for any other referer."""
    site_url = site_url.rstrip("/")
    uri = F.substr(referer, F.lit(len(site_url) + 1))
    return F.when(referer.startswith(f"{site_url}/"), _strip_query_string(uri))


def response_size(bytes_sent: Column) -> Column:
    """Parse the size in bytes. Return 0 for ``-``, malformed values and values over 12 digits."""
    return F.when(
        bytes_sent.rlike(r"\A\d{1,12}\z"), bytes_sent.try_cast("long")
    ).otherwise(0)


def _strip_query_string(uri: Column) -> Column:
    return F.substring_index(uri, "?", 1)
