"""Cluster suppliers by invoicing behavior."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    stddev_pop,
    struct,
)

from invoice_chaser.codes import ExtractionMethod
from invoice_chaser.functions.order_refs import get_extraction_method
from invoice_chaser.functions.statuses import has_error, is_credit, is_pending
from invoice_chaser.operators.states import get_daily_states
from invoice_chaser.scratch import materialized
from invoice_chaser.session import run_concurrently

SHARE_COLUMNS = ("usable_share", "error_share", "pending_share")


def compute_supplier_behavior(snapshots: DataFrame, min_invoices: int = 5) -> DataFrame:
    """Compute `SHARE_COLUMNS` over the daily states of each supplier with at least `min_invoices` credit invoices."""
    conditions = (
        get_extraction_method() != ExtractionMethod.NONE,
        has_error(),
        is_pending(),
    )
    return (
        get_daily_states(snapshots, "payment_form", "order_ref")
        .filter(is_credit() & col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(
            count_distinct("document").alias("invoices"),
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in zip(SHARE_COLUMNS, conditions, strict=True)
            ),
        )
        .filter(col("invoices") >= min_invoices)
        .drop("invoices")
    )


def segment_suppliers(
    behavior: DataFrame, n_segments: int = 4, n_init: int = 3
) -> DataFrame:
    """Assign each supplier a `segment` using k-means on the standardized shares.

    The model with the lowest training cost across `n_init` initializations is used. Segments are numbered
    by ascending share of usable order references, so their IDs keep the same meaning across runs.
    """
    behavior = materialized(behavior)
    moments = behavior.agg(
        *(struct(avg(name), stddev_pop(name)) for name in SHARE_COLUMNS)
    ).first()
    if moments[0][0] is None:
        return behavior.withColumn("segment", lit(0))
    standardized = [
        (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(SHARE_COLUMNS, moments, strict=True)
    ]
    features_df = behavior.withColumn("features", array_to_vector(array(*standardized)))

    fit_tasks = [
        partial(KMeans(k=n_segments, seed=seed, tol=0.01).fit, features_df)
        for seed in range(n_init)
    ]
    model = min(
        run_concurrently(behavior.sparkSession, *fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centers = [tuple(center) for center in model.clusterCenters()]
    cluster_to_segment = lit([sorted(centers).index(center) for center in centers])
    return model.transform(features_df).select(
        *behavior.columns, get(cluster_to_segment, "prediction").alias("segment")
    )
