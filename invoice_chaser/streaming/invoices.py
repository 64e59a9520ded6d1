"""Invoice tables updated incrementally from cleaned snapshot rows, which may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from invoice_chaser.codes import Stage
from invoice_chaser.functions.statuses import is_credit, stage
from invoice_chaser.functions.text import null_if_empty
from invoice_chaser.operators.days import collect_distinct_days
from invoice_chaser.operators.states import summarize_states, drop_null_documents
from invoice_chaser.params import RunParams
from invoice_chaser.schemas import STATUS_FIELDS
from invoice_chaser.scratch import Scratch
from invoice_chaser.session import apply_defaults
from invoice_chaser.sources.merges import filter_new_rows, upsert
from invoice_chaser.sources.tables import DatePartitionedTable
from invoice_chaser.streaming.arrivals import StreamRun


def _get_credit_stages(snapshots_df: DataFrame) -> DataFrame:
    return (
        drop_null_documents(snapshots_df)
        .filter(is_credit())
        .withColumn("stage", stage())
    )


def _upsert_invoice_updates(
    updates_df: DataFrame, table: DatePartitionedTable, runner: StreamRun
) -> StreamingQuery:
    """Upsert the updates from a per-invoice aggregation. Late rows can only move an invoice to an earlier partition."""
    apply_defaults(table.spark)
    return runner.start(
        updates_df,
        lambda batch_df, _: upsert(table, batch_df, ["document"], never_later=True),
        mode="update",
    )


class CurrentInvoices:
    """One row per invoice, with its latest state and its first-seen and last-seen dates.

    The table is partitioned by `first_seen`, so invoices that no longer appear in the snapshots are
    not rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "document string, last_seen date, supplier_id string, payment_form string, "
            f"order_ref string, {STATUS_FIELDS}, stage string"
        )
        self._table = DatePartitionedTable(spark, path, schema, "first_seen")

    def read(self) -> DataFrame:
        return self._table.read().select(
            "document", "first_seen", *self._table.columns[1:]
        )

    def follow(self, snapshots_df: DataFrame, runner: StreamRun) -> StreamingQuery:
        date_bounds = F.min("run_date").alias("first_seen"), F.max("run_date").alias(
            "last_seen"
        )
        latest_df = summarize_states(
            snapshots_df, ["document"], ["payment_form", "order_ref"], *date_bounds
        )
        return _upsert_invoice_updates(latest_df, self._table, runner)


class OverdueAlerts:
    """Alerts for invoices whose number of days in a stage has reached that stage's reminder cap.

    A late row can move an alert to an earlier date, so the streaming state holds each invoice's set of
    dates per stage. Duplicate rows do not change the state.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "document string, stage string, waiting_since date, settled_on date"
        self._table = DatePartitionedTable(spark, path, schema, "alert_date")

    def read(self) -> DataFrame:
        return self._table.read().select(
            "document", "stage", "waiting_since", "alert_date", "settled_on"
        )

    def follow(
        self, snapshots_df: DataFrame, params: RunParams, runner: StreamRun
    ) -> StreamingQuery:
        thresholds = {
            Stage.AWAITING_RECEIPT: params.receipt_cap,
            Stage.AWAITING_DECISION: params.decision_cap,
        }
        tracked_stages = [*thresholds, Stage.SETTLED]
        days_by_stage = [
            sort_array(collect_set(when(col("stage") == name, col("run_date")))).alias(
                name.value
            )
            for name in tracked_stages
        ]
        alerts_df = (
            _get_credit_stages(snapshots_df)
            .filter(col("stage").isin(*tracked_stages))
            .groupBy("document")
            .agg(*days_by_stage)
            .select(
                "document",
                inline(
                    array(
                        *(
                            self._alert(name, threshold)
                            for name, threshold in thresholds.items()
                        )
                    )
                ),
            )
            .filter(col("alert_date").isNotNull())
        )
        return _upsert_invoice_updates(alerts_df, self._table, runner)

    @staticmethod
    def _alert(waiting_stage: Stage, threshold: int) -> Column:
        alert_date = get(waiting_stage.value, threshold - 1)
        settled_days_after_alert = F.filter(
            Stage.SETTLED.value, lambda day: day > alert_date
        )
        return struct(
            lit(waiting_stage).alias("stage"),
            get(waiting_stage.value, 0).alias("waiting_since"),
            alert_date.alias("alert_date"),
            array_min(settled_days_after_alert).alias("settled_on"),
        )


class StageCounts:
    """Exact distinct counts of credit invoices per day, city and stage.

    Exact counts require tracking each group's members. These are kept in a date-partitioned table rather
    than the state store, so a micro-batch reads only the affected partitions and writes only new members.
    """

    GROUP = ("run_date", "buyer_city", "stage")

    def __init__(self, spark: SparkSession, path: str):
        group_fields = "buyer_city string, stage string"
        timestamp_field = "last_inserted_at timestamp_ntz"
        self._members = DatePartitionedTable(
            spark, f"{path}/members", f"{group_fields}, document string"
        )
        self._counts = DatePartitionedTable(
            spark,
            f"{path}/counts",
            f"{group_fields}, documents bigint, {timestamp_field}",
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def follow(self, snapshots_df: DataFrame, runner: StreamRun) -> StreamingQuery:
        stages_df = _get_credit_stages(snapshots_df).select(
            *self.GROUP, "document", col("inserted_at").alias("last_inserted_at")
        )
        return runner.start(
            stages_df,
            lambda batch_df, batch_id: self._count(
                batch_df, f"{runner.name}-{batch_id}"
            ),
        )

    def _count(self, batch_df: DataFrame, batch_key: str) -> None:
        """Commit updated counts with `batch_key` before appending members, so a retried batch is not double-counted."""
        max_inserted_at = F.max("last_inserted_at").alias("last_inserted_at")
        with Scratch(self._counts.spark) as scratch:
            # Cleaned city values are never empty, so '' is a safe sentinel for null in the join key.
            members_df = scratch.keep(
                batch_df.fillna({"buyer_city": ""})
                .groupBy(*self.GROUP, "document")
                .agg(max_inserted_at)
            )
            new_members_df = filter_new_rows(
                self._members, members_df, self._members.columns
            )
            if self._counts.notes().get("batch") != batch_key:
                days = collect_distinct_days(members_df)
                increments_df = members_df.withColumn("documents", lit(0)).unionByName(
                    new_members_df.withColumn("documents", lit(1))
                )
                increments_df = increments_df.withColumn(
                    "buyer_city", null_if_empty("buyer_city")
                ).drop("document")
                grouped = (
                    self._counts.read(days)
                    .unionByName(increments_df)
                    .groupBy(*self.GROUP)
                )
                counts_df = grouped.agg(
                    F.sum("documents").alias("documents"), max_inserted_at
                )
                self._counts.replace_days(days, counts_df, {"batch": batch_key})
            self._members.append(new_members_df)
