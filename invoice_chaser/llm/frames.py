"""DataFrame utilities shared by the corpus operators."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    forall,
    length,
    lit,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from invoice_chaser.llm.arrays import lengths_to_offsets, reduce_to_star_edges
from invoice_chaser.llm.tasks import Columns, map_partitions
from invoice_chaser.operators.components import connected_components
from invoice_chaser.scratch import Scratch

# Non-null composite key that identifies a document even if its id is null or shared by different texts.
ROW_KEY = ["key_id", "key_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS_PER_NARROW_FILE = 8
_EDGES_PER_TASK = 1_000_000

_ACTIVE_WRITES: dict[SparkSession, tuple[str, int]] = {}
_ACTIVE_WRITES_LOCK = threading.Lock()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so the last concurrent write restores it."""
    with _ACTIVE_WRITES_LOCK:
        original_value, n_writes = _ACTIVE_WRITES.get(spark) or (
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
            0,
        )
        _ACTIVE_WRITES[spark] = original_value, n_writes + 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            if (n_writes := _ACTIVE_WRITES.pop(spark)[1]) > 1:
                _ACTIVE_WRITES[spark] = original_value, n_writes - 1
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


class Workspace(Scratch):
    """A `Scratch` that deletes shuffle files after writing each table, since they can be as large as the corpus."""

    def keep(self, df: DataFrame) -> DataFrame:
        with _enable_shuffle_cleanup(df.sparkSession):
            return super().keep(df)

    def keep_narrow(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow table of ids and counts with fewer partitions.

        The shuffle partition count is tuned for text and would produce many small files.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_files = n_partitions // _PARTITIONS_PER_NARROW_FILE
        return self.keep(df.repartition(n_files) if n_files > 1 else df)


def materialize_until_release(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame in a `Workspace` that lives until `release_scratch` is called."""
    return Workspace(df.sparkSession).keep_narrow(df)


def find_component_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Run `connected_components` on a materialized edge list with node ids of type long.

    Each task first contracts a bounded chunk of edges locally, which avoids most of the shuffles.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                buffer = np.hstack([buffer, batch.columns])
            if batch is None or buffer.shape[1] >= _EDGES_PER_TASK:
                yield reduce_to_star_edges(
                    buffer.ravel(), *np.arange(buffer.size).reshape(buffer.shape)
                )
                buffer = buffer[:, :0]

    partitioned_edges = edges.repartition(edges.count() // _EDGES_PER_TASK + 1)
    return connected_components(
        map_partitions(partitioned_edges, contract_edges, "node long, root long"),
        workspace.keep_narrow,
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def build_row_key() -> list[Column]:
    """Build the `ROW_KEY` columns. Rows with the same id and text get the same key."""
    doc_id = col("doc_id").cast("long")
    row_hash = xxhash64(doc_id, col("text").cast("string"))
    return [coalesce(doc_id, lit(0)).alias("key_id"), row_hash.alias("key_hash")]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the `ROW_KEY` and nest all input columns in a `row` struct to avoid clashes with temporary columns."""
    return docs.select(*build_row_key(), struct("*").alias("row"))


def unwrap_rows(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Reverse `wrap_rows` and replace the text. If `n_chars` exists, recompute it where the text changed."""
    row = col("row").withField("text", col("text"))
    row_schema = wrapped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        is_unchanged = col("text").eqNullSafe(col("row.text"))
        n_chars = length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    return (
        wrapped_df.select("row", text.alias("text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it, even inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def filter_finite_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep rows with a non-null `vec_id` and an `embedding` with no null, infinite or NaN elements."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return vectors.select(col("vec_id").cast("long"), "embedding", *extra_cols).filter(
        col("vec_id").isNotNull() & is_finite
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by `vec_id`, keeping the `embedding` that sorts first."""
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def compute_global_offsets(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    size: Column,
    workspace: Workspace,
) -> DataFrame:
    """Return each row's `id_col` (a long) and `position`: the exclusive prefix sum of `size` in the given order.

    Rows are range-partitioned, then sorted and summed within each partition. Only one total per
    shuffle partition is collected and broadcast. `df` is read twice and should be materialized.
    """

    def compute_local_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_total = 0
        for batch in batches:
            offsets = running_total + lengths_to_offsets(batch["size"].to_numpy())
            running_total = offsets[-1]
            yield batch[id_col], batch["range"], offsets[:-1], offsets[1:]

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.select(
        id_col, size.alias("size"), spark_partition_id().alias("range")
    )
    local_offsets = workspace.keep_narrow(
        map_partitions(
            sorted_df,
            compute_local_offsets,
            f"{id_col} long, range int, start long, end long",
        )
    )
    partition_totals = (
        local_offsets.groupBy("range")
        .agg(F.max("end").alias("size"))
        .toArrow()
        .sort_by("range")
    )
    partition_offsets = pa.table(
        {
            "range": partition_totals["range"],
            "shift": lengths_to_offsets(np.asarray(partition_totals["size"]))[:-1],
        }
    )
    joined_df = local_offsets.join(
        broadcast(df.sparkSession.createDataFrame(partition_offsets)), "range"
    )
    return joined_df.select(id_col, (col("shift") + col("start")).alias("position"))
