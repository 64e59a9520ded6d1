"""Stage valid and rejected rows in separate tables with a single pass over the input."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from invoice_chaser.sources.folders import Folder
from invoice_chaser.sources.tables import (
    IN_PLACE_OPTIONS,
    FoldersByDay,
    Table,
    new_load_id,
)


def stage_with_quarantine(
    table: Table, quarantine: Table, day: date, df: DataFrame
) -> tuple[FoldersByDay, FoldersByDay]:
    """Stage one day's rows in `table`, routing those with a non-null `rejected` struct to `quarantine`.

    A single job writes valid and rejected rows to separate partitions, and the rejected partition is then
    moved to the quarantine table. No folder is created for a table with no rows. Neither table is committed.
    """
    load_id = new_load_id()
    day_column = table.day_column
    partition_value = (
        when(col("rejected").isNull(), str(day)).otherwise("rejected").alias(day_column)
    )
    df.select(partition_value, *table.columns, "rejected.*").write.partitionBy(
        day_column
    ).parquet(f"{table.path}/{load_id}")
    load_folder = Folder(table.spark, f"{table.path}/{load_id}")
    if load_folder.has(f"{day_column}=rejected"):
        load_folder.move(
            f"{day_column}=rejected",
            f"{quarantine.path}/{load_id}/{quarantine.day_column}={day}",
        )
    return table.staged(load_id), quarantine.staged(load_id)


def stage_days_apart(
    table: Table, quarantine: Table, today: date, df: DataFrame
) -> tuple[FoldersByDay, FoldersByDay]:
    """Stage multiple days like `stage_with_quarantine`, without a shuffle. Rows with a `reason` go to `quarantine`.

    Rejected rows are staged under `today` or the latest date of the valid rows, whichever is later.
    """
    load_id = new_load_id()
    day_column = table.day_column
    partition_value = (
        when(col("reason").isNull(), col(day_column).cast("string"))
        .otherwise("rejected")
        .alias(day_column)
    )
    writer = df.select(partition_value, *quarantine.columns).write.options(
        **IN_PLACE_OPTIONS
    )
    writer.partitionBy(day_column).parquet(f"{table.path}/{load_id}")
    load_folder = Folder(table.spark, f"{table.path}/{load_id}")
    if load_folder.has(f"{day_column}=rejected"):
        quarantine_day = max(
            [
                str(today),
                *(
                    name.partition("=")[2]
                    for name in load_folder.names(f"{day_column}=[0-9]*")
                ),
            ]
        )
        load_folder.move(
            f"{day_column}=rejected",
            f"{quarantine.path}/{load_id}/{quarantine.day_column}={quarantine_day}",
        )
    return table.staged(load_id), quarantine.staged(load_id)
