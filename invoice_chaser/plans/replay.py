"""Incrementally replay completed days for only the invoices whose inputs have changed.

Invoices are independent of each other. When a notice arrives late or is retracted, or snapshot rows
are added to a processed day, only the affected invoices go through routing, lookups and the ledger
again. Each run keeps its original time, and closings and compactions are reapplied in their original order.
Stored changes for all other invoices are carried over, and all days are published in a single step.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from invoice_chaser.plans.passes import PassRunner
from invoice_chaser.plans.progress import LedgerProgress
from invoice_chaser.scratch import Scratch
from invoice_chaser.sources.ledger import LedgerVersions

# Broadcast document lists up to this in-memory size to avoid shuffling the tables they filter.
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_ENTRY = 80


class SnapshotAdditions(NamedTuple):
    """The `rows` added to the stored snapshots of `days` since they were run. These must be the only changes."""

    days: Collection[date]
    rows: DataFrame


def replay_ledger(
    runner: PassRunner,
    ledger: LedgerVersions,
    additions: SnapshotAdditions | None = None,
) -> LedgerVersions:
    """Return a draft of the same ledger versions with all journal entries for their days and any `additions` applied.

    Also corrects the run output tables: newly due reminders are added to the outbox partition for their day,
    and those no longer due are removed. Contacts for replayed invoices come from the current directory.

    If `runner` lacks a run's snapshot, days up to and including that run stay unchanged until a later job provides it.
    """
    store = runner.store
    progress = LedgerProgress(runner.store, ledger)
    updated_days = set(additions.days if additions else ())
    replayable_days = progress.replayable_days(
        runner.inputs.days if runner.inputs else ()
    )
    start_day = min(
        updated_days.union(progress.behind_journal()).intersection(replayable_days),
        default=None,
    )
    if start_day is None:
        return ledger

    runs, snapshot_versions = {
        day: progress.runs.get(day) for day in replayable_days if day >= start_day
    }, store.snapshots.changes()
    runs |= {
        day: runs[day]._replace(snapshot=snapshot_versions[day])
        for day in updated_days.intersection(runs)
    }
    new_entries_df = store.journal.entries_beyond(
        min(progress.bases[day].journal for day in runs)
    )
    affected_documents = new_entries_df.filter(
        col("run_date") <= ledger.newest()
    ).select("document")
    if additions:
        affected_documents = affected_documents.union(additions.rows.select("document"))
    with Scratch(store.spark) as scratch:
        document_filter = _build_document_filter(affected_documents, scratch)
        *_, draft = replace(runner, only=document_filter).passes(
            ledger.before(start_day), runs, until=ledger.newest()
        )
        return draft.with_changes(
            ledger.changes(since=start_day).join(
                document_filter, "document", "left_anti"
            )
        )


def _build_document_filter(
    affected_documents: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the distinct documents, with a broadcast hint if they fit within `MAX_BROADCAST_BYTES`.

    Adaptive query execution would only choose a broadcast after starting to shuffle the other side of the join.
    """
    observation = Observation()
    estimated_bytes = F.sum(BYTES_PER_ENTRY + 2 * octet_length("document"))
    document_filter = scratch.keep(
        affected_documents.distinct().observe(
            observation, estimated_bytes.alias("bytes")
        )
    )
    return (
        broadcast(document_filter)
        if (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else document_filter
    )
