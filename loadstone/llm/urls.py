"""URL parsing and canonicalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_PARTS_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*+)://([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)

# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# Percent-encoded unreserved characters: letters, digits and "-._~".
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#`` (empty if none)."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the text between the host and the next ``?`` or ``#`` (empty if none)."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host and replaces an empty path with ``/``. Removes the default port, the
    host's trailing dot, the fragment and tracking parameters, and sorts the remaining parameters.
    Percent-encoding and the path segments ``.`` and ``..`` are normalized per RFC 3986, section 6.2.2.
    """
    scheme, userinfo, host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 6)
    )
    scheme = ascii_lower(scheme)
    path = _normalize_percent_encoding(path)
    query = _normalize_percent_encoding(query)
    default_port_pattern = when(scheme == "https", r"\.?(:443|:)?$").otherwise(
        r"\.?(:80|:)?$"
    )
    query_params = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    base_url = concat(
        scheme,
        lit("://"),
        userinfo,
        regexp_replace(ascii_lower(host), default_port_pattern, ""),
        _remove_dot_segments(path),
    )
    sorted_query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(scheme != "", concat_ws("?", base_url, sorted_query))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_digits = substring(part, 2, 2)
        suffix = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_digits).cast("string"), suffix),
            )
            .when(
                part.rlike(r"^%\p{XDigit}{2}"),
                concat(lit("%"), upper(hex_digits), suffix),
            )
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin(".", "./"), acc)
            .when(segment.isin("..", "../"), regexp_replace(acc, r"/[^/]*+/\z", "/"))
            .otherwise(concat(acc, segment))
        )

    return aggregate(split(substr(path, lit(2)), "(?<=/)"), lit("/"), resolve_segment)
