"""Bucketed Parquet directories, which Spark can join and group on the bucket key without a shuffle.

Spark only supports bucketing on catalog tables, so each call temporarily registers its directories as
an external table. Dropping that table preserves the files and leaves nothing in the catalog.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.sources.folders import Folder


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows into `count` buckets by the `key` column."""

    key: str
    count: int

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write `df` to a new directory with at most one file per bucket and partition."""
        spark = df.sparkSession
        writer = df.repartition(self.count, self.key).write.format("parquet")
        with _temp_table_name(spark) as table_name:
            writer = (
                writer.partitionBy(*partition_by)
                .bucketBy(self.count, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(table_name, path=Folder(spark, path).uri)

    def read(
        self, spark: SparkSession, root: str, folders: Sequence[str], schema: str
    ) -> DataFrame:
        """Read `folders` under `root` as one table. All must have been written with this bucket spec."""
        if not folders:
            return spark.read.schema(schema).parquet()
        with _temp_table_name(spark) as table_name:
            layout = (
                f"USING parquet CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS"
            )
            path_glob = f"{Folder(spark, root).uri}/{{{','.join(folders)}}}"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) {layout} LOCATION :folders",
                {"folders": path_glob},
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.invoice_chaser_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
