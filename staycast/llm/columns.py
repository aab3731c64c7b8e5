"""Column helpers that keep operators independent of the input schema."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_bytes(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_bytes(text_col)).alias("variant")
    )


def select_rows_by_keys(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Semi-join `docs` to `keys` on `row_key`, deduplicating before the single shuffle."""
    key_col = temp_column_name()
    deduplicated = docs.withColumn(key_col, row_key(id_col, text_col)).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(keys.toDF(key_col), key_col, "left_semi").drop(key_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
