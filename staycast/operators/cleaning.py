"""Parse raw string records into a typed panel with the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from staycast.functions.text import (
    clean_text,
    parse_decimal,
    parse_integer,
    parse_label,
)
from staycast.operators.relational import has_hot_key, latest_per_key
from staycast.settings import LABEL, PANEL_KEY
from staycast.sources.schemas import PANEL_SCHEMA
from staycast.sources.tables import require_columns


def parse_field(text: Column, field: StructField) -> Column:
    """Parse a string column as the field's data type, returning null if parsing fails."""
    if field.name == LABEL:
        value = parse_label(text)
    elif isinstance(field.dataType, IntegralType):
        value = parse_integer(text)
    elif isinstance(field.dataType, FractionalType):
        value = parse_decimal(text)
    else:
        value = clean_text(text)
    return value.try_cast(field.dataType)


def clean_panel(
    raw_df: DataFrame,
    schema: StructType = PANEL_SCHEMA,
    keys: Sequence[str] = PANEL_KEY,
    order_by: str = "seq",
    cluster_by: str | None = None,
) -> DataFrame:
    """Trim and cast the columns of `schema`, then deduplicate to the latest row per valid key.

    Blank and unparseable values become null. Implausible values are left for the validator to
    check. Keys are compared after parsing, so '+12' and '0012' are the same employee. The latest
    row is kept as is, even if an earlier row had fewer nulls.

    Set `cluster_by` to one of the keys to repartition by it, so downstream windows over that key
    reuse this shuffle. Repartitioning is skipped if the column has a hot key.
    """
    require_columns(raw_df.columns, [order_by, *schema.names], "the raw records")
    typed_df = raw_df.select(
        order_by, *[_clean_field(field).alias(field.name) for field in schema]
    )
    if cluster_by and not has_hot_key(typed_df.dropna(subset=cluster_by), cluster_by):
        typed_df = typed_df.dropna(subset=cluster_by).repartition(cluster_by)
    # Filter on a flag: Spark would push a filter on the keys down to the scan and parse them again.
    flagged_df = typed_df.withColumn("_keyless", reduce(or_, map(isnull, keys)))
    latest_df = latest_per_key(flagged_df, keys, [order_by]).filter(~col("_keyless"))
    return latest_df.select(
        *keys, order_by, *[name for name in schema.names if name not in keys]
    )


def rows_without_key(
    raw_df: DataFrame,
    schema: StructType = PANEL_SCHEMA,
    keys: Sequence[str] = PANEL_KEY,
) -> DataFrame:
    """Return the raw rows `clean_panel` rejects, with `fault` naming the first invalid key."""
    key_errors = [
        when(_clean_field(schema[key]).isNull(), f"unreadable {key}") for key in keys
    ]
    return raw_df.withColumn("fault", coalesce(*key_errors)).dropna(subset="fault")


def _clean_field(field: StructField) -> Column:
    return parse_field(col(field.name).cast("string"), field)
