"""Read a named sheet from any number of workbooks, parsing each on an executor."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from invoice_chaser.schemas import text_schema
from invoice_chaser.scratch import materialized
from invoice_chaser.sources import xlsx

# Serialize the parser with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path` and `content` of every .xlsx file at or under `path`, including empty files."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    contents_df = files_df.select(
        col("_metadata.file_path").alias("file_path"), "content"
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so they are reported too.
    empty_files_df = (
        _list_scanned_files(files_df)
        .join(contents_df, "file_path", "left_anti")
        .withColumn("content", lit(b""))
    )
    return contents_df.unionByName(empty_files_df)


def _list_scanned_files(df: DataFrame) -> DataFrame:
    """Return the `file_path` of each input file of `df`.

    Executors list large directory trees to build Spark's file index. The paths are parallelized directly
    from that index within the JVM, so they are never collected into Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        regexp_replace("value", "^([^/]+:)///", "$1/").alias("file_path")
    )


def read_sheets(
    workbooks_df: DataFrame, sheet_name: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read the named sheet from each workbook, adding `file_path`, `sheet_row` and `problem` columns.

    Row 1 must contain the keys of `column_mapping`, in any order. Those columns are returned as cleaned
    strings under the mapped names, and rows where all of them are empty are skipped. An invalid file
    yields one row with `sheet_row` 0 and `problem` set to 'unreadable', 'no_sheet' or 'no_header'.
    """
    schema = StructType.fromDDL(
        f"file_path string, sheet_row int, {text_schema(*column_mapping.values())}, problem string"
    )
    headers = list(column_mapping)
    arrow_schema = to_arrow_schema(schema)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"], strict=True
            ):
                rows = [
                    (file_path, *row)
                    for row in xlsx.read_table(content.as_py(), sheet_name, headers)
                ]
                if rows:
                    yield pa.record_batch(
                        list(zip(*rows, strict=True)), schema=arrow_schema
                    )

    # Parsing is expensive relative to file size, so repartition even small inputs across all cores.
    files_df = workbooks_df.select("file_path", "content")
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_path")
    return files_df.mapInArrow(parse_workbooks, schema)


def read_sheet_strict(
    spark: SparkSession, path: str, sheet_name: str, headers: Sequence[str]
) -> DataFrame:
    """Read a sheet using `headers` as column names. Raise `ValueError` if no workbook is found or any is invalid."""
    workbooks_df = scan_workbooks(spark, path)
    if workbooks_df.isEmpty():
        raise ValueError(f"there is no workbook at {path}")
    sheet_df = materialized(
        read_sheets(workbooks_df, sheet_name, {header: header for header in headers})
    )
    error_row = sheet_df.where(col("problem").isNotNull()).first()
    if error_row:
        raise ValueError(
            f"can't read sheet {sheet_name} of {error_row.file_path}: {error_row.problem}"
        )
    return sheet_df.select(*headers)
