"""Read input tables with declared schemas, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number
from pyspark.sql.types import StructType

from staycast.sources.files import SharedPath
from staycast.sources.footers import find_file_missing_columns
from staycast.sources.schemas import TABLE_SCHEMAS, select_fields

# RFC 4180 with a header, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{table}.parquet"


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` if any required column is missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def load_panel(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the columns of `schema`, by name, from Parquet, ORC or CSV files.

    With an explicit schema, Spark fills a missing column with nulls and a model would silently
    learn nothing from it, so the files' actual columns are validated first.
    """
    if fmt == "csv":
        # With a unique null sentinel, unquoted empty fields read as null and quoted ones as "".
        strict_options = {
            "enforceSchema": "false",
            "mode": "FAILFAST",
            "nullValue": uuid4().hex,
        }
        options = {**CSV_DIALECT, **strict_options, **options}
    file_schema = _validated_schema(spark, path, schema.names, fmt, **options)
    read_fields = [
        schema[field.name] if field.name in schema.names else field
        for field in file_schema
    ]
    return spark.read.load(path, fmt, StructType(read_fields), **options).select(
        *schema.names
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read the given `columns` of a table, defaulting to all declared columns."""
    schema = select_fields(TABLE_SCHEMAS[table], columns or TABLE_SCHEMAS[table].names)
    return load_panel(spark, table_path(data_dir, table), schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text into the `export_lines` schema, with `line_id` increasing within each file.

    Large files are split into blocks. Line IDs start from each block's byte offset, which
    preserves their order without counting the lines in preceding blocks.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    block_window = Window.partitionBy("file_name", "block_start").orderBy("read_order")
    line_id = col("block_start") + row_number().over(block_window)
    return lines_df.select(line_id.alias("line_id"), "file_name", "line_text")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = (),
    max_files: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, with at most `max_files` files per micro-batch."""
    schema = select_fields(TABLE_SCHEMAS[table], columns or TABLE_SCHEMAS[table].names)
    path = table_path(data_dir, table)
    location = SharedPath(spark, path)
    if any(not name.startswith(("_", ".")) for name in location.children()):
        _validated_schema(spark, path, schema.names, "parquet")
    if location.is_file():
        # The streaming file source requires a folder or a glob, so use a glob for a single file.
        path = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _validated_schema(
    spark: SparkSession, path: str, required: Sequence[str], fmt: str, **options: str
) -> StructType:
    df = spark.read.load(path, fmt, **options)
    require_columns(df.columns, required, path)
    if fmt == "parquet" and (invalid_file := find_file_missing_columns(df, required)):
        file_name, file_columns = invalid_file
        require_columns(file_columns, required, file_name)
    return df.schema
