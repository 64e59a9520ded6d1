"""Predict whether an invoice will be slow to settle from its first observed state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    min_by,
    rint,
    struct,
)

from invoice_chaser.analytics.history import first_settled_day
from invoice_chaser.codes import ExtractionMethod, Stage
from invoice_chaser.functions.order_refs import get_extraction_method
from invoice_chaser.functions.statuses import is_credit
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import get_daily_states
from invoice_chaser.scratch import materialized
from invoice_chaser.session import run_concurrently

# High-cardinality columns, target-encoded from their track records instead of one-hot encoded.
TRACK_RECORD_KEYS = ("supplier_id", "buyer_city")
# Pseudo-count of invoices used to smooth each target encoding toward the global mean.
PRIOR_INVOICES = 4
# Target encodings are rounded to this step to bound the number of distinct feature vectors.
TRACK_RECORD_STEP = 0.05
# Each threshold adds an indicator for invoices first seen at least this many days after their document date.
LATENESS_THRESHOLDS = (7, 14)


def settlement_cases(snapshots: DataFrame, slow_after_days: int = 14) -> DataFrame:
    """Return each invoice's first state with a `slow` label, if that state is credit and has a document date."""
    columns = (
        "supplier_id",
        "payment_form",
        "order_ref",
        "document_date",
        "buyer_city",
    )
    settled_in_time = datediff("settled_on", "document_date") <= slow_after_days
    return (
        get_daily_states(snapshots, *columns)
        .groupBy("document")
        .agg(
            min_by(struct("run_date", "stage", *columns), "run_date").alias("first"),
            first_settled_day().alias("settled_on"),
        )
        .select("document", "first.*", "settled_on")
        .filter(is_credit() & col("document_date").isNotNull())
        .select(
            "document",
            "document_date",
            *TRACK_RECORD_KEYS,
            "stage",
            get_extraction_method().alias("method"),
            datediff("run_date", "document_date").alias("days_unseen"),
            (~coalesce(settled_in_time, lit(False))).alias("slow"),
        )
    )


@dataclass(frozen=True)
class SlowSettlementModel:
    """Logistic regression on stage, order reference, lateness, and target-encoded supplier and city.

    Attributes:
        records: Target encoding statistics per `key_name` and `key`: the number of training `invoices`
            and the `excess` of slow ones over the expected count. It grows with the number of suppliers,
            so it is kept as a DataFrame and joined.
    """

    regression: LogisticRegressionModel
    records: DataFrame

    @classmethod
    def fit(cls, cases: DataFrame) -> SlowSettlementModel:
        """Train on the output of `settlement_cases`. Training is deterministic.

        Cases are aggregated into counts per distinct feature vector (roughly ten thousand at most).
        The optimizer iterates over only these weighted rows, in a fixed order.
        """
        label = col("slow").cast("double")
        base_rate = cases.agg(avg(label)).first()[0] or 0.0
        unpivoted = cases.unpivot("slow", list(TRACK_RECORD_KEYS), "key_name", "key")
        excess = (count_if("slow") - count("*") * base_rate).alias("excess")
        track_records = materialized(
            aggregate_per_key(
                unpivoted, ["key_name", "key"], count("*").alias("invoices"), excess
            )
        )

        features = _build_features(own_excess=label - base_rate)
        counts = (
            _join_track_records(cases, track_records)
            .groupBy(array(*features).alias("values"), label.alias("label"))
            .count()
        )
        # Add one all-zero feature vector per class so the fit is well defined for any training set.
        pseudo_cases = cases.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(features)), col("id").cast("double"), lit(1)
        )
        training_df = (
            counts.union(pseudo_cases)
            .repartition(1)
            .sortWithinPartitions("values", "label", "count")
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.002, maxIter=50, tol=1e-5
        )
        return cls(
            estimator.fit(
                materialized(training_df).withColumn(
                    "features", array_to_vector("values")
                )
            ),
            track_records,
        )

    def score(self, cases: DataFrame) -> DataFrame:
        """Add `risk`, the probability of slow settlement. Unseen suppliers and cities default to the global mean."""
        weights = self.regression.coefficients.toArray().tolist()
        terms = (
            weight * feature
            for weight, feature in zip(weights, _build_features(), strict=True)
        )
        risk = 1 / (1 + exp(-sum(terms, lit(self.regression.intercept))))
        return _join_track_records(cases, self.records).select(
            *cases.columns, risk.alias("risk")
        )

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already contain a model."""
        run_concurrently(
            self.records.sparkSession,
            lambda: self.regression.save(f"{path}/regression"),
            lambda: self.records.write.parquet(f"{path}/records"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SlowSettlementModel:
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/records"),
        )


def _join_track_records(cases: DataFrame, track_records: DataFrame) -> DataFrame:
    for key_name in TRACK_RECORD_KEYS:
        record = struct("invoices", "excess").alias(f"{key_name}_record")
        lookup_df = track_records.filter(col("key_name") == key_name).select(
            col("key").alias(key_name), record
        )
        cases = cases.join(lookup_df, key_name, "left")
    return cases


def _build_features(own_excess: Column | None = None) -> list[Column]:
    """Build the feature columns. In training, `own_excess` is subtracted for leave-one-out target encoding."""

    def target_encode(key_name: str) -> Column:
        excess = col(f"{key_name}_record.excess")
        invoices = col(f"{key_name}_record.invoices")
        if own_excess is not None:
            excess = excess - own_excess
            invoices = invoices - 1
        return coalesce(
            rint(excess / (invoices + PRIOR_INVOICES) / TRACK_RECORD_STEP)
            * TRACK_RECORD_STEP,
            lit(0.0),
        )

    indicators = [
        *(col("stage") == stage for stage in Stage),
        *(col("method") == method for method in ExtractionMethod),
        *(col("days_unseen") >= days for days in LATENESS_THRESHOLDS),
    ]
    return [
        *(indicator.cast("double") for indicator in indicators),
        *map(target_encode, TRACK_RECORD_KEYS),
    ]
