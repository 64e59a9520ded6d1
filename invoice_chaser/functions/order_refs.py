"""Extract purchase order numbers from the cleaned, supplier-entered `order_ref` column."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length, regexp_extract, when

from invoice_chaser.codes import ExtractionMethod

ORDER_NO_LENGTH = 6

# Matches a number with an optional sign, currency symbol, separators and exponent.
LENIENT_NUMBER_PATTERN = (
    r"\A[+-]?[$]?([0-9][0-9,]*[.]?[0-9]*|[.][0-9]+)([eEdD][+-]?[0-9]{1,2})?\z"
)
DIGIT_RUN_PATTERN = f"[0-9]{{{ORDER_NO_LENGTH}}}"
OVERLONG_DIGIT_RUN_PATTERN = f"[0-9]{{{ORDER_NO_LENGTH + 1}}}"


def _is_order_number(order_ref: Column) -> Column:
    return (length(order_ref) == ORDER_NO_LENGTH) & order_ref.rlike(
        LENIENT_NUMBER_PATTERN
    )


def _contains_order_number(order_ref: Column) -> Column:
    """Check for a six-digit sequence and no longer one, which would indicate a different numbering scheme."""
    return order_ref.rlike(DIGIT_RUN_PATTERN) & ~order_ref.rlike(
        OVERLONG_DIGIT_RUN_PATTERN
    )


def get_extraction_method() -> Column:
    """Return the `ExtractionMethod` that `extract_order_number` uses for the row's `order_ref`."""
    order_ref = col("order_ref")
    return (
        when(_is_order_number(order_ref), ExtractionMethod.DIRECT)
        .when(_contains_order_number(order_ref), ExtractionMethod.RESCUED)
        .otherwise(ExtractionMethod.NONE)
    )


def extract_order_number() -> Column:
    """Return `order_ref` if it is a six-character number, otherwise its first six-digit sequence or null."""
    order_ref = col("order_ref")
    embedded_number = when(
        _contains_order_number(order_ref),
        regexp_extract(order_ref, DIGIT_RUN_PATTERN, 0),
    )
    return when(_is_order_number(order_ref), order_ref).otherwise(embedded_number)
