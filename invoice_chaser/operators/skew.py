"""Utilities for skewed data, where one key or one duplicated row accounts for a large share of all rows.

Tables are multisets, so a join multiplies duplicates. To avoid that, such steps work on *counted*
DataFrames, where a `copies` column holds the multiplicity of each row. The rows are expanded again
only when a result is output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from invoice_chaser.scratch import Scratch, materialized

# Rows with a fan-out up to this threshold are expanded without repartitioning.
SMALL_FAN_OUT = 64

# Larger fan-outs are split into blocks of output rows, which are then distributed across tasks.
ROWS_PER_BLOCK = 20_000
BLOCKS_PER_TASK = 50


def repartition_for_fan_out(
    df: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    """Repartition by `keys`, deriving the partition count from the expected number of output blocks.

    Adaptive query execution (AQE) can't choose the count, since it only sees the size before the fan-out.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(num_blocks, parallelism), num_blocks // BLOCKS_PER_TASK, 1), *keys
    )


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, keeping the result eligible for skew join optimization.

    AQE splits a skewed join only if both sides come directly from a shuffle. Also grouping by the
    hash of the keys prevents the join from being fused with this aggregation, and lets sort-based
    aggregates avoid comparing long, similar strings.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    if not aggregates:
        return hashed.select("_key_hash", *keys).distinct().drop("_key_hash")
    return hashed.groupBy("_key_hash", *keys).agg(*aggregates).drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting hot keys. Eagerly counts the `right` rows per key.

    AQE detects skew by input size, so it misses keys with few input rows but many output rows. Such
    keys get one salt per output block: left rows are distributed across the salts, and right rows
    are replicated for each salt. All other keys use a regular join.
    """
    keys = list(keys)
    right_counts = aggregate_per_key(
        right.dropna(subset=keys), keys, count("*").alias("_partners")
    )
    right_counts = right_counts.filter(col("_partners") > SMALL_FAN_OUT)
    if right_counts.isEmpty():
        return left.join(right, keys, how)

    materialize = (scratch or Scratch(left.sparkSession)).keep
    num_blocks = ceil(F.sum("_partners") / ROWS_PER_BLOCK)
    num_salts = least(num_blocks, ceil(count("*") / SMALL_FAN_OUT))
    hot_keys = materialize(
        aggregate_per_key(
            left.join(right_counts, keys),
            keys,
            num_blocks.alias("_blocks"),
            num_salts.alias("_salts"),
        )
    )
    total_blocks = hot_keys.agg(F.sum("_blocks")).first()[0] or 0

    # Salting by position also spreads identical rows. Materialize so that task retries see the same salts.
    round_robin_salt = pmod(
        monotonically_increasing_id() + spark_partition_id(), "_salts"
    )
    salted_left = materialize(
        left.join(hot_keys, keys).select(*left.columns, round_robin_salt.alias("_salt"))
    )
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    replicated_right = right.join(hot_keys, keys).select(
        *right.columns, all_salts.alias("_salt")
    )
    salted_keys = [*keys, "_salt"]
    hot_joined = repartition_for_fan_out(salted_left, salted_keys, total_blocks).join(
        repartition_for_fan_out(replicated_right, salted_keys, total_blocks),
        salted_keys,
    )
    return (
        left.join(hot_keys, keys, "left_anti")
        .join(right, keys, how)
        .union(hot_joined.drop("_salt"))
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one row with a `copies` count."""
    return aggregate_per_key(df, df.columns, count("*").alias("copies"))


def multiply_copies(joined: DataFrame, match_count_col: str) -> DataFrame:
    """Multiply `copies` by the join match count in `match_count_col`, treating null as 1."""
    return joined.withColumn(
        "copies", col("copies") * coalesce(match_count_col, lit(1))
    ).drop(match_count_col)


def explode_copies(
    counted: DataFrame, block_size: int = ROWS_PER_BLOCK, flood: int | None = None
) -> DataFrame:
    """Repeat each row `copies` times. `flood` is the `sum_skewed_copies` total; if omitted, a Spark job computes it."""
    flood = counted.agg(sum_skewed_copies()).first()[0] if flood is None else flood
    return (
        explode_unskewed_copies(counted).union(
            explode_skewed_copies(counted, flood, block_size)
        )
        if flood
        else explode_unskewed_copies(counted)
    )


def sum_skewed_copies() -> Column:
    """Return an aggregate that sums `copies` over the rows with more than `SMALL_FAN_OUT` copies."""
    return coalesce(F.sum(when(col("copies") > SMALL_FAN_OUT, col("copies"))), lit(0))


def explode_unskewed_copies(counted: DataFrame) -> DataFrame:
    """Expand the rows with at most `SMALL_FAN_OUT` copies, without a shuffle."""
    return _explode_range(
        counted.filter(col("copies") <= SMALL_FAN_OUT), lit(1), col("copies")
    )


def explode_skewed_copies(
    counted: DataFrame, flood: int, block_size: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Split skewed rows into blocks, repartition for their total copy count (`flood`), and expand them."""
    copies, start = col("copies"), col("_start")
    block_starts = explode(sequence(lit(1), copies, lit(block_size)))
    blocks = counted.filter(copies > SMALL_FAN_OUT).withColumn("_start", block_starts)
    blocks = repartition_for_fan_out(blocks, blocks.columns, -(-flood // block_size))
    return _explode_range(blocks, start, least(start + (block_size - 1), copies))


def _explode_range(df: DataFrame, first: Column, last: Column) -> DataFrame:
    return df.withColumn("_copy", explode(sequence(first, last))).drop(
        "copies", "_start", "_copy"
    )


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `line`, the 1-based row number within each group, and `line_count`, the group size.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly,
    numbered within each partition, and offset by the group's row count in earlier partitions.
    Range boundaries are sampled, so the sorted rows are materialized before being used twice. The
    `group` columns must not be null.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialized(df.orderBy(*group, *order).withColumns(position_columns))
    range_keys = [*group, "_range"]
    group_window = Window.partitionBy(*group)
    last_line = F.sum("_rows").over(group_window.orderBy("_range"))
    offsets = aggregate_per_key(
        sorted_df,
        range_keys,
        count("*").alias("_rows"),
        F.max("_place").alias("_last_place"),
    ).select(
        *range_keys,
        (last_line - col("_last_place")).alias("_shift"),
        F.sum("_rows").over(group_window).alias("line_count"),
    )
    line = (col("_place") + col("_shift")).alias("line")
    return sorted_df.join(offsets, range_keys).select(*df.columns, line, "line_count")
