"""Match invoices to purchase orders when either side can arrive arbitrarily late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    datediff,
    explode,
    floor,
    lit,
    sequence,
    trunc,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from invoice_chaser.functions.order_refs import extract_order_number
from invoice_chaser.functions.statuses import is_credit
from invoice_chaser.operators.days import collect_distinct_days
from invoice_chaser.operators.skew import salted_join
from invoice_chaser.schemas import column_names
from invoice_chaser.scratch import Scratch
from invoice_chaser.session import run_concurrently
from invoice_chaser.sources.merges import append_new, filter_new_rows
from invoice_chaser.sources.tables import DatePartitionedTable
from invoice_chaser.streaming.arrivals import StreamRun

ORDER_KEY_SCHEMA = "order_no string, day date, party string"
MATCH_SCHEMA = "document string, document_date date, order_no string, warehouse string, order_date date"


class OrderMatches:
    """Deduplicated matches between credit invoices and the orders they reference.

    An order matches if it is dated from `days_before` the invoice to `days_after` it. Each side is
    stored as a table of distinct `(order_no, day, party)` keys, where `party` is the invoice or the
    warehouse. A micro-batch joins only its new keys, against the month partitions in range. A
    stream-stream join would need unbounded state for both sides and could not split a hot join key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days_before: int = 90,
        days_after: int = 30,
    ):
        self._days_before = days_before
        self._days_after = days_after
        self._invoices = DatePartitionedTable(
            spark, f"{path}/invoices", ORDER_KEY_SCHEMA, "month"
        )
        self._orders = DatePartitionedTable(
            spark, f"{path}/orders", ORDER_KEY_SCHEMA, "month"
        )
        self._matches = DatePartitionedTable(
            spark, f"{path}/matches", MATCH_SCHEMA, "month"
        )

    def read(self) -> DataFrame:
        return self._matches.read().drop("month")

    def follow(
        self, snapshots_df: DataFrame, orders_df: DataFrame, runner: StreamRun
    ) -> StreamingQuery:
        """Start a streaming query that matches cleaned snapshot rows to cleaned orders."""
        invoice_keys_df = snapshots_df.filter(is_credit()).select(
            extract_order_number(), "document_date", "document", lit(True)
        )
        order_keys_df = orders_df.select(
            "order_no", "order_date", "warehouse", lit(False)
        )
        keys_df = (
            invoice_keys_df.union(order_keys_df)
            .toDF(*column_names(ORDER_KEY_SCHEMA), "on_invoice")
            .dropna()
        )
        return runner.start(
            keys_df.withColumn("month", trunc("day", "month")), self._match
        )

    def _match(self, batch_df: DataFrame, _: int) -> None:
        """Write the batch's matches before its keys, so a retry of an interrupted batch still treats the keys as new."""
        spark = self._matches.spark
        keys = column_names(ORDER_KEY_SCHEMA)
        with Scratch(spark) as scratch:
            deduplicated_df = scratch.keep(batch_df.distinct())
            new_invoices_df = filter_new_rows(
                self._invoices, deduplicated_df.filter("on_invoice"), keys
            )
            new_orders_df = filter_new_rows(
                self._orders, deduplicated_df.filter("NOT on_invoice"), keys
            )
            existing_orders_df = _read_months_in_range(
                self._orders, new_invoices_df, self._days_before, self._days_after
            )
            existing_invoices_df = _read_months_in_range(
                self._invoices, new_orders_df, self._days_after, self._days_before
            )
            all_orders_df = existing_orders_df.unionByName(
                new_orders_df.drop("on_invoice")
            )
            matches_df = self._pairs(new_invoices_df, all_orders_df, scratch).union(
                self._pairs(existing_invoices_df, new_orders_df, scratch)
            )
            append_new(self._matches, matches_df, column_names(MATCH_SCHEMA))
            run_concurrently(
                spark,
                lambda: self._invoices.append(new_invoices_df),
                lambda: self._orders.append(new_orders_df),
            )

    def _pairs(
        self, invoices_df: DataFrame, orders_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Range join invoices to orders. Date bins are as wide as the match window, so an invoice joins at most two."""
        bin_size = self._days_before + self._days_after + 1

        def get_date_bin(offset_days: int) -> Column:
            return floor((unix_date("day") + offset_days) / bin_size)

        candidate_bins = explode(
            sequence(get_date_bin(-self._days_before), get_date_bin(self._days_after))
        )
        binned_invoices_df = invoices_df.withColumn(
            "span", candidate_bins
        ).withColumnsRenamed({"day": "document_date", "party": "document"})
        binned_orders_df = orders_df.select(
            "order_no", get_date_bin(0), "day", "party"
        ).toDF("order_no", "span", "order_date", "warehouse")
        is_in_window = datediff("order_date", "document_date").between(
            -self._days_before, self._days_after
        )
        candidates_df = salted_join(
            binned_invoices_df, binned_orders_df, ["order_no", "span"], scratch=scratch
        )
        return candidates_df.filter(is_in_window).select(
            "month", *column_names(MATCH_SCHEMA)
        )


def _read_months_in_range(
    table: DatePartitionedTable,
    incoming_df: DataFrame,
    lookback_days: int,
    lookahead_days: int,
) -> DataFrame:
    """Read the month partitions within `lookback_days` before or `lookahead_days` after any month in `incoming_df`.

    Months are compared by date difference, since shifting a date near `date.min` or `date.max` would overflow.
    """
    incoming_months = collect_distinct_days(incoming_df, "month")
    max_days_in_month = 31
    offset_range = range(
        -lookback_days - max_days_in_month, lookahead_days + max_days_in_month
    )
    return table.read(
        month
        for month in table.days()
        if any(
            (month - incoming_month).days in offset_range
            for incoming_month in incoming_months
        )
    )
