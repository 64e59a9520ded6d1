"""Tests for published CSV reports: multi-day writes in one job, route ordering and write failure handling."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from invoice_chaser.operators.report import order_by_route
from invoice_chaser.sources.published import PublishedReports
from invoice_chaser.sources.tables import DatePartitionedTable
from tests.rows import DAY, at, make_df

REPORT_SCHEMA = "route int, document string"


def read_csv_files(folder):
    return [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(Path(folder).rglob("*.csv"))
    ]


def make_report(spark, document):
    return make_df(spark, [(DAY, 1, document)], f"run_date date, {REPORT_SCHEMA}")


@pytest.mark.parametrize("days", [1, 3])
def test_daily_reports_are_sorted_by_route_and_empty_report_is_header_only(
    spark, tmp_path, configure, days
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = DatePartitionedTable(spark, f"{tmp_path}/report", REPORT_SCHEMA)
    reports = PublishedReports(spark, f"{tmp_path}/out")
    expressions = (
        f"date_add(DATE '{DAY}', int(id % {days})) run_date",
        "int(id % 5) route",
        "string(id) document",
    )
    table.append(spark.range(600).selectExpr(*expressions))
    reports.replace(
        order_by_route(table.read()), [at(offset) for offset in range(days + 1)]
    )
    for offset in range(days):
        parts = read_csv_files(reports.folder(at(offset)))
        assert len(parts) > 1 and all(
            part[0] == ["route", "document"] for part in parts
        )
        expected = sorted(
            [str(row_id % 5), str(row_id)] for row_id in range(offset, 600, days)
        )
        assert [row for part in parts for row in part[1:]] == expected
    assert read_csv_files(reports.folder(at(days))) == [[["route", "document"]]]


def test_failed_write_preserves_report_and_overwrite_archives_previous_version(
    spark, tmp_path
):
    reports = PublishedReports(spark, str(tmp_path))
    header = ["route", "document"]
    reports.replace(make_report(spark, "first"), [at(0)])
    failing_df = make_report(spark, "lost").withColumn(
        "document", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        reports.replace(failing_df, [at(0)])
    assert read_csv_files(reports.folder(at(0))) == [[header, ["1", "first"]]]

    reports.replace(make_report(spark, "evening"), [at(0, 18)])
    reports.replace(make_report(spark, "second"), [at(0)])
    assert read_csv_files(reports.folder(at(0))) == [[header, ["1", "second"]]]
    assert read_csv_files(reports.folder(at(0, 18))) == [[header, ["1", "evening"]]]
    assert read_csv_files(tmp_path / "_history") == [[header, ["1", "first"]]]
