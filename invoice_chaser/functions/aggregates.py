"""Aggregate expressions for selecting one row per group in the same pass as counts and sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when


def first_row_by(*sort_keys: str | Column, among: Column | None = None) -> Column:
    """Return the group's first row in ascending `sort_keys` order, as a struct containing each named column.

    Keys passed by name sort nulls last. Column expressions are used only for ordering and must not be null.
    If `among` is given, only rows that satisfy that condition are considered.
    """
    fields = []
    for position, key in enumerate(sort_keys):
        if isinstance(key, str):
            fields += [isnull(key).alias(f"_order_{position}"), col(key)]
        else:
            fields.append(key.alias(f"_order_{position}"))
    return F.min(struct(*fields) if among is None else when(among, struct(*fields)))


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key for `first_row_by` that orders the local timestamps in `timestamp_col` latest first."""
    return lit("1970-01-01").cast("timestamp_ntz") - col(timestamp_col)


def any_row(condition: Column) -> Column:
    """Return whether any row in the group satisfies `condition`. The result is never null."""
    return count_if(condition) > 0


def unpack_struct(struct_col: str, *field_names: str) -> list[Column]:
    """Return the given fields of a struct column as a list of columns."""
    return [col(f"{struct_col}.{name}") for name in field_names]
