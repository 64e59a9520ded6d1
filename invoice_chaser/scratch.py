"""Scratch storage for intermediate results in the cluster's shared directory."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.session import is_local
from invoice_chaser.sources.folders import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="invoice-chaser-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables stored in a dedicated directory so that they survive executor loss.

    When used as a context manager, the tables are deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = new_scratch_path(spark, "steps")
        self._tables: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a Parquet table and read it back to truncate the lineage.

        Unlike a checkpoint, the table supports column pruning downstream and lets
        the planner choose join strategies based on its actual size.
        """
        name = uuid.uuid4().hex
        self._tables.append(name)
        _ACTIVE_SCRATCHES.add(self)
        rows.write.parquet(f"{self._root}/{name}")
        return self._spark.read.schema(rows.schema).parquet(f"{self._root}/{name}")

    def clear(self) -> None:
        """Delete the tables materialized so far. Their DataFrames can't be used afterwards."""
        folder = Folder(self._spark, self._root)
        while self._tables:
            folder.remove(self._tables.pop())
        _ACTIVE_SCRATCHES.discard(self)


_ACTIVE_SCRATCHES: set[Scratch] = set()


def release_scratch() -> None:
    """Delete all remaining intermediate tables that back the results returned by this process.

    Call this only when no job is running and those results have been written or are no longer needed.
    """
    for scratch in list(_ACTIVE_SCRATCHES):
        scratch.clear()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a `Scratch` that is retained until `release_scratch` is called."""
    return Scratch(rows.sparkSession).keep(rows)
