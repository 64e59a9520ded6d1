"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each member has a `group`, a `weight` and a `label`; members with the same label need no comparison.
Groups are hash-partitioned into blocks, and a tile is a pair of blocks. The label with the largest
total weight gets dedicated blocks that are never paired with each other, so the cost stays linear
in the number of known duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from invoice_chaser.operators.skew import aggregate_per_key


def with_label_weights(members: DataFrame) -> DataFrame:
    """Add each group's `main_label`, `main_weight` and `other_weight`, dropping single-label groups."""
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_weights = aggregate_per_key(
        label_weights,
        ["group"],
        F.max(struct("weight", "label"))["label"].alias("main_label"),
        F.max("weight").alias("main_weight"),
        (F.sum("weight") - F.max("weight")).alias("other_weight"),
    )
    return members.join(group_weights.filter(col("other_weight") > 0), "group")


def estimate_tile_count(block_weight: int) -> Column:
    """Estimate how many tiles a row from `with_label_weights` is replicated to."""
    compared_weight = col("other_weight") + when(
        col("label") != col("main_label"), col("main_weight")
    ).otherwise(0)
    return ceil(compared_weight / block_weight)


def tiled(members: DataFrame, member: str, block_weight: int) -> DataFrame:
    """Explode the output of `with_label_weights` into one row per member and `tile`, adding its `side`.

    `side` is -1 or 1, or 0 when a block is paired with itself. Any two members of a group with
    different labels are paired in exactly one tile.
    """
    fits_one_block = col("main_weight") + col("other_weight") <= block_weight
    n_mixed_blocks = ceil(col("other_weight") / block_weight)
    n_main_blocks = when(fits_one_block, 0).otherwise(
        ceil(col("main_weight") / block_weight)
    )
    in_main_block = ~fits_one_block & (col("label") == col("main_label"))
    salt = xxhash64(member)
    block = when(in_main_block, n_mixed_blocks + pmod(salt, n_main_blocks)).otherwise(
        pmod(salt, n_mixed_blocks)
    )
    n_partners = when(in_main_block, n_mixed_blocks).otherwise(
        n_mixed_blocks + n_main_blocks
    )
    replicated = members.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("byte")
    temp_columns = ("main_label", "main_weight", "other_weight", "block", "partner")
    return replicated.withColumns({"tile": tile, "side": side}).drop(*temp_columns)


def get_block_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical if a block is paired with itself."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
