"""URL canonicalization as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|fbclid|gclid|msclkid)(=|$)"
# Percent-encoded unreserved characters: letters, digits and -._~ (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL per RFC 3986 and strip its fragment and tracking parameters.

    Lowercases the scheme and host, removes default ports and dot segments, normalizes percent
    encoding and sorts query parameters by name. Returns null if the scheme or host is missing.
    """
    pattern = r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#\s>]+)([^?#>]*)\??([^#>]*)"
    parts = (regexp_extract(trim(url), pattern, group) for group in range(1, 6))
    scheme, userinfo, host, path, query = parts
    origin = concat(lower(scheme), userinfo, lower(host))
    origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$|:$", "$1$2")
    return concat(nullif(origin, lit("")), _path(path), _normalize_query(query))


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        hex_digits = substring(chunk, 2, 2)
        rest = substr(chunk, lit(4))
        decoded = concat(unhex(hex_digits).cast("string"), rest)
        unescaped = when(chunk.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded)
        uppercased = concat(lit("%"), upper(hex_digits), rest)
        return unescaped.when(chunk.rlike(r"^%\p{XDigit}{2}"), uppercased).otherwise(
            chunk
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        resolved = when(segment == ".", acc).when(segment == "..", parent)
        return resolved.otherwise(concat(acc, lit("/"), segment))

    relative = substr(
        regexp_replace(_normalize_percent_encoding(path), r"/\.\.?$", "$0/"), lit(2)
    )
    return aggregate(split(relative, "/"), lit(""), resolve_segment)


def _normalize_query(query: Column) -> Column:
    params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    # Keep the sort stable, since the order of repeated parameters may be significant.
    keyed = transform(
        params, lambda p, i: struct(substring_index(p, "=", 1), i, p.alias("p"))
    )
    return regexp_replace(array_join(sort_array(keyed)["p"], "&"), "^(?=.)", "?")
