"""Shared streaming utilities: file sources and a restartable micro-batch runner."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from invoice_chaser import schemas
from invoice_chaser.operators.conform import clean_orders, clean_rows, clean_snapshots


def _arriving(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_snapshot_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream cleaned rows from the snapshot files at `path`."""
    return clean_snapshots(_arriving(spark, path, schemas.SNAPSHOT, files_per_batch))


def read_item_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream cleaned rows from the notice-queue files at `path`."""
    return clean_rows(_arriving(spark, path, schemas.QUEUE, files_per_batch))


def read_order_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream cleaned rows from the order-grid files at `path`."""
    return clean_orders(_arriving(spark, path, schemas.ORDER_GRID, files_per_batch))


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming query with the given checkpoint and trigger settings.

    Attributes:
        checkpoint: Checkpoint location. A job restarted with the same location resumes from it.
        interval: Trigger interval, such as '5 minutes'. If unset, the job processes all available
            data and stops.
    """

    checkpoint: str
    interval: str | None = None

    @property
    def name(self) -> str:
        """A hash of the checkpoint location, used to distinguish this job's batch IDs from those of other jobs."""
        return hashlib.sha256(self.checkpoint.encode()).hexdigest()[:16]

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. It must be idempotent, as a restart can replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)
