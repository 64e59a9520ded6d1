"""Column expressions for cleaning, parsing and formatting strings."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    split,
    transform,
    translate,
    trim,
    when,
)


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def clean(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and non-breaking spaces are preserved."""
    return null_if_empty(trim(text))


def clean_code(text: Column | str) -> Column:
    """Clean and lowercase a case-insensitive value."""
    return lower(clean(text))


def clean_order_ref(text: Column | str) -> Column:
    """Trim an order reference. Null becomes '' so that it still matches as a join key."""
    return coalesce(trim(text), lit(""))


def fill_template(template: str) -> Column:
    """Replace each `{column}` placeholder in `template` with that column's value, rendering nulls as ''."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(col(column).cast("string"))
    return concat_ws("", *parts)


def split_addresses(text: Column | str) -> Column:
    """Split a ';'-separated list into trimmed, lowercase addresses, dropping empty entries."""
    return array_compact(
        transform(split(text, ";"), lambda address: clean_code(address))
    )


def parse_amount(text: Column | str) -> Column:
    """Parse an amount such as '$ 1,234.50' as an exact decimal, or return null if it is malformed."""
    stripped = translate(text, "$, ", "")
    is_valid = stripped.rlike(r"\A-?[0-9]{1,15}(\.[0-9]{1,2})?\z")
    return when(is_valid, stripped.try_cast("decimal(18,2)"))
