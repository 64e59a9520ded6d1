"""Supplier entity resolution and invoicing metrics. All functions expect cleaned snapshot rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    percentile,
    sqrt,
    struct,
    try_divide,
    unix_date,
    zip_with,
)

from invoice_chaser.analytics.history import (
    get_credit_state_transitions,
    first_settled_day,
)
from invoice_chaser.codes import ExtractionMethod, Stage
from invoice_chaser.functions.aggregates import any_row
from invoice_chaser.functions.order_refs import get_extraction_method
from invoice_chaser.functions.statuses import has_error, is_credit, is_done, is_settled
from invoice_chaser.functions.suppliers import normalize_name, extract_tax_id_base
from invoice_chaser.operators.components import connected_components
from invoice_chaser.operators.skew import aggregate_per_key, salted_join
from invoice_chaser.operators.states import get_daily_states
from invoice_chaser.scratch import materialized


def build_supplier_scorecard(snapshots: DataFrame) -> DataFrame:
    """Summarize credit invoices per supplier: count, usable references, errors, claims and days to settle.

    Each invoice is attributed to the supplier in its latest state. The exact median is computed from a
    histogram with one row per duration in days, regardless of the supplier's invoice volume.
    """
    latest_state = max_by(
        struct("supplier_id", "payment_form", "order_ref", "document_date"), "run_date"
    )
    invoices = (
        get_daily_states(snapshots, "payment_form", "order_ref", "document_date")
        .groupBy("document")
        .agg(
            latest_state.alias("latest"),
            any_row(has_error()).alias("failed"),
            any_row(is_settled() & is_done("claim")).alias("rejected"),
            first_settled_day().alias("settled_on"),
        )
        .select("latest.*", "failed", "rejected", "settled_on")
        .filter(is_credit() & col("supplier_id").isNotNull())
    )
    histogram = invoices.groupBy(
        "supplier_id", datediff("settled_on", "document_date").alias("days")
    ).agg(
        F.count("*").alias("invoices"),
        count_if(get_extraction_method() != ExtractionMethod.NONE).alias("usable"),
        count_if("failed").alias("with_error"),
        F.count("settled_on").alias("settled"),
        count_if("rejected").alias("claimed"),
    )
    return histogram.groupBy("supplier_id").agg(
        F.sum("invoices").alias("documents"),
        (F.sum("usable") / F.sum("invoices")).alias("usable_share"),
        *(F.sum(name).alias(name) for name in ("with_error", "settled", "claimed")),
        percentile("days", 0.5, col("invoices")).alias("median_days"),
    )


def detect_supplier_error_spikes(
    snapshots: DataFrame,
    baseline_days: int = 14,
    min_baseline: int = 20,
    min_errors: int = 3,
    min_score: float = 3.0,
) -> DataFrame:
    """Find days on which a supplier's invoice error rate is significantly above its rolling baseline.

    The score is the binomial z-score against the smoothed rate of the previous `baseline_days`.
    Rows are aggregated per supplier and day before the window is applied.
    """
    baseline_window = (
        Window.partitionBy("supplier_id")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-baseline_days, -1)
    )
    documents = col("documents")
    errors = col("errors")
    rate = col("baseline_rate")
    return (
        get_daily_states(snapshots)
        .filter(col("supplier_id").isNotNull())
        .groupBy("supplier_id", "run_date")
        .agg(F.count("*").alias("documents"), count_if(has_error()).alias("errors"))
        .withColumns(
            {
                "seen": F.sum(documents).over(baseline_window),
                "failed": F.sum(errors).over(baseline_window),
            }
        )
        .withColumn("baseline_rate", (col("failed") + 1) / (col("seen") + 2))
        .withColumn(
            "score", (errors - documents * rate) / sqrt(documents * rate * (1 - rate))
        )
        .filter(
            (col("seen") >= min_baseline)
            & (errors >= min_errors)
            & (col("score") > min_score)
        )
        .drop("seen", "failed")
    )


def estimate_settlement_probability(
    snapshots: DataFrame, num_steps: int = 10
) -> DataFrame:
    """Estimate the probability of settling within `num_steps` more observations, per supplier and stage.

    Each supplier's observed transitions define a Markov chain over the five stages. The transition matrix
    fits in one row, so all iterations run in a single expression with no additional shuffle.
    """
    stages = list(Stage)
    transitions = get_credit_state_transitions(snapshots).filter(
        (col("from_stage") != Stage.SETTLED) & col("supplier_id").isNotNull()
    )

    def count_transitions_from(from_stage: Stage) -> Column:
        is_from_stage = col("from_stage") == from_stage
        return array(
            *(
                count_if(is_from_stage & (col("to_stage") == to_stage))
                for to_stage in stages
            )
        )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def apply_markov_step(probs: Column, _: Column) -> Column:
        def update_probability(counts: Column, current_prob: Column) -> Column:
            weighted_sum = sum_array(
                zip_with(counts, probs, lambda count, target_prob: count * target_prob)
            )
            return coalesce(try_divide(weighted_sum, sum_array(counts)), current_prob)

        return zip_with("counts", probs, update_probability)

    initial_probs = lit([float(stage == Stage.SETTLED) for stage in stages])
    settlement_probs = aggregate(
        array_repeat(lit(0), num_steps), initial_probs, apply_markov_step
    )
    return (
        transitions.groupBy("supplier_id")
        .agg(array(*map(count_transitions_from, stages)).alias("counts"))
        .withColumns(
            {
                "stage": lit([stage.value for stage in stages]),
                "settle_chance": settlement_probs,
            }
        )
        .select("supplier_id", inline(arrays_zip("stage", "counts", "settle_chance")))
        .select(
            "supplier_id",
            "stage",
            sum_array(col("counts")).cast("bigint").alias("moves"),
            "settle_chance",
        )
        .filter(col("moves") > 0)
    )


def _build_identity_keys(suppliers: DataFrame) -> DataFrame:
    """Return the distinct, non-empty match keys for each `supplier_id`: its tax ID base and normalized names."""
    keys = array(
        struct(
            lit("base").alias("basis"), extract_tax_id_base("supplier_id").alias("key")
        ),
        struct(
            lit("name").alias("basis"), normalize_name("supplier_name").alias("key")
        ),
    )
    supplier_keys = suppliers.select("supplier_id", inline(keys))
    return aggregate_per_key(
        supplier_keys.filter(col("supplier_id").isNotNull() & (col("key") != "")),
        supplier_keys.columns,
    )


def find_exception_list_near_misses(
    snapshots: DataFrame, exception_suppliers: DataFrame
) -> DataFrame:
    """Find unlisted suppliers sharing a tax ID base or name with an exception supplier, and count their invoices."""
    name_variants = aggregate_per_key(snapshots, ["supplier_id", "supplier_name"])
    unlisted_suppliers = name_variants.join(
        aggregate_per_key(exception_suppliers, ["supplier_id"]),
        "supplier_id",
        "left_anti",
    )
    listed_keys = _build_identity_keys(
        exception_suppliers.withColumnRenamed("name", "supplier_name")
    )
    invoice_counts = aggregate_per_key(
        snapshots, ["supplier_id"], count_distinct("document").alias("documents")
    )
    return (
        salted_join(
            _build_identity_keys(unlisted_suppliers),
            listed_keys.withColumnRenamed("supplier_id", "listed_id"),
            ["basis", "key"],
        )
        .groupBy("supplier_id", "listed_id")
        .agg(
            any_row(col("basis") == "base").alias("same_base"),
            any_row(col("basis") == "name").alias("same_name"),
        )
        .join(invoice_counts, "supplier_id")
    )


def resolve_supplier_identities(snapshots: DataFrame) -> DataFrame:
    """Group tax IDs into connected components linked by a shared tax ID base or normalized name.

    IDs that share a key are linked to the minimum ID for that key rather than pairwise, so the number
    of edges for a common name is linear in the number of IDs.
    """
    supplier_rows = snapshots.filter(col("supplier_id").isNotNull())
    name_variants = materialized(
        supplier_rows.select("supplier_id", "supplier_name").distinct()
    )
    identity_keys = _build_identity_keys(name_variants)
    min_id_per_key = aggregate_per_key(
        identity_keys, ["basis", "key"], F.min("supplier_id").alias("anchor")
    )
    components = connected_components(
        identity_keys.join(min_id_per_key, ["basis", "key"]).select(
            "supplier_id", "anchor"
        )
    )
    components = components.toDF("supplier_id", "group_id")
    group_sizes = aggregate_per_key(
        components, ["group_id"], (F.count("*") + 1).alias("group_size")
    )
    return (
        aggregate_per_key(name_variants, ["supplier_id"])
        .join(components, "supplier_id", "left")
        .withColumn("group_id", coalesce("group_id", "supplier_id"))
        .join(group_sizes, "group_id", "left")
        .fillna({"group_size": 1})
        .select("supplier_id", "group_id", "group_size")
    )
