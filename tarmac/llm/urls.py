"""Column expressions for parsing and canonicalizing URLs. All tolerate malformed input."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
    upper,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track a visitor and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def url_parameters(url: Column) -> Column:
    """Extract the query parameters as an array of raw `name=value` strings."""
    return array_remove(split(_extract_url_part(url, 3), "&"), "")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of `url`, or null if it has no scheme or host.

    Lowercases the scheme and host, uppercases percent escapes and sorts query parameters. Removes
    enclosing angle brackets, default ports, tracking parameters and the fragment. An empty path
    becomes `/`.
    """
    url = regexp_replace(trim(url), r"(?s)^<(.*)>$", "$1")
    scheme = lower(regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://[^/?#]", 1))
    origin = regexp_replace(
        concat(nullif(scheme, lit("")), lit("://"), url_host(url)),
        r"^(?:(http://.*):80|(https://.*):443)$",
        "$1$2",
    )
    path = regexp_replace(url_path(url), "^$", "/")
    query_params = F.filter(
        url_parameters(url), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = array_join(
        sort_array(transform(query_params, _uppercase_percent_escapes)), "&"
    )
    return concat(
        origin, concat_ws("?", _uppercase_percent_escapes(path), nullif(query, lit("")))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _uppercase_percent_escapes(text: Column) -> Column:
    def uppercase_leading_escape(segment: Column) -> Column:
        escape = upper(regexp_extract(segment, "^%[0-9A-Fa-f]{2}", 0))
        return overlay(segment, escape, 1)

    return array_join(transform(split(text, "(?=%)"), uppercase_leading_escape), "")
