"""Default run parameters and shared setup helpers for the queries."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from invoice_chaser.params import RunParams
from invoice_chaser.plans.loading import import_ledger
from invoice_chaser.plans.worklist_plan import ContactDirectory, WorklistPlan
from invoice_chaser.scratch import new_scratch_path
from invoice_chaser.session import apply_defaults
from invoice_chaser.sources.inputs import InputFolder
from invoice_chaser.sources.store import Store

# The run that produced the input ledger, the next scheduled run, and the run for that day's second export.
PREVIOUS_RUN = RunParams(datetime(2024, 1, 12, 8))
MORNING_RUN = RunParams(datetime(2024, 1, 15, 8))
EVENING_RUN = RunParams(datetime(2024, 1, 15, 18))


def open_inputs(spark: SparkSession, data_dir: str) -> InputFolder:
    return InputFolder(apply_defaults(spark), data_dir)


def create_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_with_ledger(inputs: InputFolder, params: RunParams) -> Store:
    """Create a store seeded with the input ledger as of the day before the run date."""
    store = create_store(inputs.spark)
    import_ledger(store, inputs.ledger, as_of=params.run_date - timedelta(days=1))
    return store


def directory(inputs: InputFolder) -> ContactDirectory:
    return ContactDirectory(
        inputs.orders, inputs.warehouses, inputs.exception_suppliers
    )


def build_day_plan(inputs: InputFolder, params: RunParams) -> WorklistPlan:
    """Build the worklist plan for the run date's input snapshot."""
    return WorklistPlan(inputs.snapshots, inputs.ledger, directory(inputs), params)
