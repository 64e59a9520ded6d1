"""Queries for supplier identity resolution and invoicing performance."""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.analytics import suppliers
from invoice_chaser.queries.common import open_inputs


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each supplier on usable order references, errors, claims and days to settlement."""
    return suppliers.build_supplier_scorecard(open_inputs(spark, data_dir).snapshots)


def supplier_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a supplier's invoice error rate is far above that of the previous two weeks."""
    return suppliers.detect_supplier_error_spikes(
        open_inputs(spark, data_dir).snapshots
    )


def settlement_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an invoice settles within the next ten runs, by supplier and stage."""
    return suppliers.estimate_settlement_probability(
        open_inputs(spark, data_dir).snapshots
    )


def exception_list_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that miss the exception route only because the list formats their tax ID differently."""
    inputs = open_inputs(spark, data_dir)
    return suppliers.find_exception_list_near_misses(
        inputs.snapshots, inputs.exception_suppliers
    )


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax IDs that belong to the same supplier, linked by formatting variants and shared names."""
    return suppliers.resolve_supplier_identities(open_inputs(spark, data_dir).snapshots)
