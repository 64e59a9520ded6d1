"""Publish user-facing CSV reports, with a folder per day and a subfolder per run time.

All days of a job are written to a staging folder first and then moved into place, so a failed write
leaves existing reports intact. Replaced reports are archived rather than deleted.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.sources.files import write_csv
from invoice_chaser.sources.folders import Folder


class PublishedReports:
    """Report folders under `path`. `_history` holds each job's staging folder and the reports it replaced."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def folder(self, run_ts: datetime) -> str:
        return f"{self._path}/{_format_report_path(run_ts)}"

    def replace(self, rows: DataFrame, runs: Sequence[datetime]) -> None:
        """Replace the reports for `runs` (one run per day) with `rows`, whose leading sort key must be `run_date`.

        Report files preserve row order. A day with no rows gets a header-only file.
        """
        root = Folder(self._spark, self._path)
        staging_dir = f"_history/{uuid.uuid4().hex}"
        write_csv(rows, f"{self._path}/{staging_dir}", partition_by=["run_date"])
        header = ",".join(rows.drop("run_date").columns)
        for run_ts in runs:
            partition_dir = f"{staging_dir}/run_date={run_ts.date()}"
            if not root.has(partition_dir):
                Folder(self._spark, f"{self._path}/{partition_dir}").create_text(
                    "part-00000.csv", f"{header}\n"
                )
            if root.has(_format_report_path(run_ts)):
                root.move(
                    _format_report_path(run_ts),
                    f"{self._path}/{staging_dir}/{_format_report_path(run_ts)}",
                )
            root.move(partition_dir, self.folder(run_ts))


def _format_report_path(run_ts: datetime) -> str:
    return f"{run_ts:%y%m%d}/report_{run_ts:%H-%M}"
