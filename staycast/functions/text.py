"""Strict parsing of manually entered text. Whitespace is trimmed and invalid input becomes null."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    when,
    xxhash64,
)

from staycast.functions.numbers import as_column

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts alone would also accept '3d', 'Infinity' and hexadecimal floats.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim_whitespace(text), lit(""))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return _extract_full_match(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_decimal(text: Column | str) -> Column:
    """Parse an ASCII decimal, with optional sign and exponent, as a finite double."""
    number = _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_label(text: Column | str) -> Column:
    """Parse a binary label, accepting only '0' and '1'."""
    return _extract_full_match(text, "[01]").cast("int")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def folder_name(code: Column | str) -> Column:
    """Map a code to a unique directory name that is safe on any file system.

    Short uppercase alphanumeric codes are used as is, and null maps to 'none'. Other codes are
    sanitized and given a hash suffix, so 'a01', 'A01 ' and '' map to distinct directories.
    """
    code = as_column(code)
    safe_prefix = left(regexp_replace(code, "[^0-9A-Za-z]", ""), lit(24))
    return (
        when(code.isNull(), "none")
        .when(code.rlike(r"\A[0-9A-Z]{1,24}\z") & (code != "NONE"), code)
        .otherwise(concat(safe_prefix, lit("~"), F.hex(xxhash64(code))))
    )


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches `pattern`, otherwise null."""
    anchored_pattern = rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"
    return nullif(regexp_extract(text, anchored_pattern, 1), lit(""))
