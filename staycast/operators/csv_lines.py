"""Parse CSV lines into typed columns when the column order varies between files.

`lines_df` has `line_id` (increasing within a file), `file_name` and `line_text`. Headers are joined
to the lines so that a large file can be parsed in parallel across tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    when,
)

from staycast.functions.csv import split_fields
from staycast.functions.text import ascii_lower, clean_text
from staycast.operators.cleaning import parse_field
from staycast.operators.relational import first_row_per_group, null_safe_join
from staycast.settings import PANEL_KEY
from staycast.sources.schemas import PANEL_SCHEMA

_LEADING_BYTE_ORDER_MARK = "\\A\ufeff"


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with `header_id`, column `names` and any errors in `faults`."""
    header = regexp_replace("line_text", _LEADING_BYTE_ORDER_MARK, "")
    headers_df = first_row_per_group(lines_df, ["file_name"], ["line_id"]).select(
        "file_name",
        col("line_id").alias("header_id"),
        split_fields(ascii_lower(header)).alias("names"),
    )
    column_errors = array_compact(
        array(*[_header_column_error(name) for name in PANEL_SCHEMA.names])
    )
    quoting_errors = when(col("names").isNull(), array(lit("broken quoting")))
    return headers_df.withColumn("faults", quoting_errors.otherwise(column_errors))


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a `status` and either typed values or `refused_text`.

    A line is rejected as 'bad_header' if its file's header is invalid, as 'malformed' if its
    quoting or field count is wrong, or as 'bad_value' if its key is missing or a number cannot be
    parsed. All other lines are 'ok'.
    """
    body_df = null_safe_join(
        lines_df.filter(col("line_text") != ""), headers_df, ["file_name"]
    )
    body_df = body_df.filter(col("line_id") > col("header_id"))
    split_df = body_df.withColumn("fields", split_fields(col("line_text")))

    text_df = split_df.withColumns(
        {f"{name}_text": _field_text(name) for name in PANEL_SCHEMA.names}
    )
    typed_df = text_df.withColumns(
        {
            field.name: parse_field(col(f"{field.name}_text"), field)
            for field in PANEL_SCHEMA
        }
    )
    validated_df = typed_df.withColumn("status", _line_status())
    is_valid = col("status") == "ok"
    values = [when(is_valid, col(name)).alias(name) for name in PANEL_SCHEMA.names]
    rejected_text = when(~is_valid, col("line_text")).alias("refused_text")
    return validated_df.select("line_id", "file_name", "status", *values, rejected_text)


def _header_column_error(name: str) -> Column:
    occurrences = size("names") - size(array_remove("names", name))
    return when(occurrences == 0, f"missing {name}").when(
        occurrences > 1, f"repeated {name}"
    )


def _field_text(name: str) -> Column:
    index = (array_position("names", name) - 1).cast("int")
    return get("fields", index)


def _line_status() -> Column:
    is_malformed = col("fields").isNull() | (size("fields") != size("names"))
    missing_keys = [col(key).isNull() for key in PANEL_KEY]
    parse_failures = [
        isnull(name) & isnotnull(clean_text(f"{name}_text"))
        for name in PANEL_SCHEMA.names
    ]
    return (
        when(size("faults") > 0, "bad_header")
        .when(is_malformed, "malformed")
        .when(reduce(or_, missing_keys + parse_failures), "bad_value")
        .otherwise("ok")
    )
