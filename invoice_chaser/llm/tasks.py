"""Helpers for running NumPy and Arrow code inside Spark tasks on bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from invoice_chaser.llm.arrays import (
    iter_batch_ranges,
    lengths_to_offsets,
    mark_run_starts,
)

# One NumPy or Arrow array per result column.
Columns = Sequence[np.ndarray | pa.Array]

SLICE_BYTES = 4 << 20


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `compute` to each partition with `mapInArrow`, casting the columns it yields to `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `compute` to each record batch to produce the result columns."""
    return map_partitions(rows, lambda batches: map(compute, batches), schema)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `limit` bytes of `column`. An oversized row gets its own slice."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_batch_ranges(lengths_to_offsets(lengths), limit):
            yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame, compute: Callable[[pa.Array], Columns], result_schema: str
) -> DataFrame:
    """Replace the `text` column with the columns that `compute` derives from it. Null text is treated as empty."""
    passthrough_schema = rows.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "text"):
            yield [
                *batch.select(passthrough_cols).columns,
                *compute(batch["text"].fill_null("")),
            ]

    return map_partitions(
        rows,
        process_partition,
        StructType(
            passthrough_schema.fields + StructType.fromDDL(result_schema).fields
        ),
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group is split, yielding each batch with its group offsets."""
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_starts = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))
        pending_group = batch.slice(group_starts[-1])
        if len(group_starts) > 1:
            yield batch.slice(0, group_starts[-1]), group_starts
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def map_groups(
    rows: DataFrame, key: str, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group rows by an integer `key` and map each group to NumPy result columns. The caller must bound group size.

    Unlike `applyInArrow`, this sends many groups to Python at once, which reduces overhead when most are tiny.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in align_batches_to_groups(batches, key):
            results = [
                compute(batch.slice(start, end - start))
                for start, end in pairwise(offsets)
            ]
            yield [
                np.concatenate(column_chunks)
                for column_chunks in zip(*results, strict=True)
            ]

    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key), process_partition, schema
    )
