"""Read source system exports as string columns and write reports as CSV."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_object_keys
from pyspark.sql.types import StringType, StructField, StructType

from invoice_chaser.operators.conform import require_columns

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fail on malformed records instead of producing rows of nulls. CSV fields can contain line breaks,
# so Spark reads each CSV file in a single task; large exports should be split into multiple files.
READ_OPTIONS = {
    "csv": {
        **CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

JSON_SAMPLE_SIZE = 1000


def read_grid(
    spark: SparkSession,
    path: str,
    headers: Collection[str],
    file_format: str,
    **options: str,
) -> DataFrame:
    """Read the columns in `headers` from CSV, JSON Lines or Parquet files as strings.

    Types are not inferred, so leading zeros are preserved. Columns are matched by name: extra columns are
    ignored and missing ones raise an error. `options` are passed to Spark's reader, for example `sep=';'`.
    """
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"file_format must be one of {', '.join(READ_OPTIONS)}, not {file_format!r}"
        )
    options = READ_OPTIONS[file_format] | options
    if file_format == "csv" and "lineSep" not in options:
        options["lineSep"] = _detect_line_separator(spark, path)
    if file_format == "json" and _sample_json_keys(spark, path).issuperset(headers):
        source_columns = list(headers)
    else:
        source_columns = spark.read.load(path, file_format, **options).columns
    require_columns(source_columns, headers)
    # CSV fields are matched by position, so the schema must follow the file's header order.
    field_names = source_columns if file_format == "csv" else headers
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return spark.read.load(path, file_format, schema, **options).select(*headers)


def _sample_json_keys(spark: SparkSession, path: str) -> set[str]:
    """Return the keys of the first records. These usually cover all columns, avoiding a schema inference pass."""
    keys_df = (
        spark.read.text(path).limit(JSON_SAMPLE_SIZE).select(json_object_keys("value"))
    )
    return {key for (keys,) in keys_df.collect() for key in keys or ()}


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. The parser's own auto-detection alters line breaks inside fields."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` to a new directory of CSV files with headers. File names sort in row order."""
    df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path)
