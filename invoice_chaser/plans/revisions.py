"""Closing and compaction jobs that revise a ledger version between runs.

Each job's definition and inputs are persisted along with its results. When its day is replayed,
the job is reapplied to the new version. A closing therefore survives every rebuild, unless it
depended on a reminder that no longer counts.
"""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from invoice_chaser.operators.ledger import (
    filter_by_documents,
    at_cap,
    compute_closing_changes,
    compute_compaction_changes,
    get_settled_documents,
)
from invoice_chaser.operators.states import drop_null_documents
from invoice_chaser.params import RunParams
from invoice_chaser.scratch import Scratch
from invoice_chaser.sources.ledger import LedgerVersions
from invoice_chaser.sources.store import Store

RevisionJob = dict[str, Any]

COMPACTION_JOB: RevisionJob = {"job": "compaction"}


def create_closing_job(
    store: Store, snapshots: DataFrame, params: RunParams
) -> RevisionJob:
    """Persist the invoices settled on the run date, and return a job that closes them and any at a reminder cap.

    All settled invoices are stored, since one with no ledger row now may have one after a rebuild.
    """
    closing_id = store.settlements.last_change() + 1
    day = store.ledger.versions().newest()
    settled_df = drop_null_documents(get_settled_documents(snapshots, params.run_date))
    settlements_df = settled_df.withColumn("closing", lit(closing_id).cast("bigint"))
    store.settlements.commit(
        drop=(), add=store.settlements.stage(settlements_df, [day])
    )
    caps = {"receipt_cap": params.receipt_cap, "decision_cap": params.decision_cap}
    return {
        "job": "closing",
        "number": closing_id,
        "at": params.run_ts.isoformat(),
        "caps": caps,
    }


def revise(store: Store, job: RevisionJob) -> None:
    """Apply `job` to the latest ledger version and publish it as a new revision. Earlier revisions stay readable."""
    ledger = store.ledger.versions().with_revision(job)
    store.ledger.publish(
        _apply_revision(store, ledger, len(ledger.revisions[ledger.newest()]))
    )


def reapply_revisions(
    store: Store, ledger: LedgerVersions, document_filter: DataFrame | None = None
) -> LedgerVersions:
    """Reapply the revision jobs recorded for the draft's latest day, optionally restricted to `document_filter`."""
    for revision in range(1, 1 + len(ledger.revisions.get(ledger.newest(), []))):
        ledger = _apply_revision(store, ledger, revision, document_filter)
    return ledger


def find_cap_candidates(ledger: LedgerVersions, params: RunParams) -> DataFrame:
    """Return the `document` of every stored row, current or superseded, that is open and at a cap. Needs only a scan."""
    return ledger.changes().filter(~col("closed") & at_cap(params)).select("document")


def _apply_revision(
    store: Store,
    ledger: LedgerVersions,
    revision: int,
    document_filter: DataFrame | None = None,
) -> LedgerVersions:
    day = ledger.newest()
    job = ledger.revisions[day][revision - 1]
    with Scratch(store.spark) as scratch:
        if job == COMPACTION_JOB:
            changes_df = scratch.keep(
                compute_compaction_changes(
                    ledger.read()
                    if document_filter is None
                    else ledger.rows_of(document_filter)
                )
            )
        else:
            params = RunParams(datetime.fromisoformat(job["at"]), **job["caps"])
            settled_df = (
                store.settlements.read([day])
                .filter(col("closing") == job["number"])
                .select("document")
            )
            candidates_df = scratch.keep(
                ledger.rows_of(
                    filter_by_documents(
                        settled_df.union(find_cap_candidates(ledger, params)),
                        document_filter,
                    )
                )
            )
            changes_df = compute_closing_changes(candidates_df, settled_df, params)
        return ledger.with_changes(
            changes_df.withColumns({"changed_on": lit(day), "revision": lit(revision)})
        )
