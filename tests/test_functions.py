"""Tests for text cleaning, order numbers, dates, amounts and supplier keys. Malformed inputs are synthetic."""

import re
import sys
import unicodedata
from datetime import UTC, date, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct

from invoice_chaser import DateWindow, RunParams
from invoice_chaser.functions import dates, text
from invoice_chaser.functions.aggregates import first_row_by, descending_time_key
from invoice_chaser.functions.order_refs import (
    get_extraction_method,
    extract_order_number,
)
from invoice_chaser.functions.suppliers import normalize_name, extract_tax_id_base
from tests.rows import RUN_PARAMS, at, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over one string column maps each input to its expected value."""

    def assert_expression_results(expression, cases, column="value"):
        df = make_df(spark, [(value,) for value in cases], f"{column} string")
        assert dict(df.select(column, expression).collect()) == cases

    return assert_expression_results


def test_cleaning_trims_only_ascii_spaces(check):
    check(
        text.clean("value"),
        {" Ab 0 ": "Ab 0", "\ta\xa0": "\ta\xa0", "  ": None, "": None, None: None},
    )
    check(text.clean_code("value"), {" CRÉDITO": "crédito", " ": None})
    check(text.clean_order_ref("value"), {" OC 1 ": "OC 1", " ": "", None: ""})


def test_extracts_direct_and_embedded_order_numbers(check):
    direct = ["123456", "012345", "1234.5", "12,345", "-12345", "$12345", "123e45"]
    embedded = [
        "OC-123456",
        "123456/654321",
        "first line\n123456",
        "123456\n",
        "123456\xa0",
    ]
    unusable = [
        "",
        "12345",
        "1234567",
        "123456 y 7654321",
        "123-456",
        "ABCDEF",
        "12345\n",
        "１２３４５６",
    ]
    cases = (
        {reference: ("direct", reference) for reference in direct}
        | dict.fromkeys(embedded, ("rescued", "123456"))
        | dict.fromkeys(unusable, ("none", None))
    )
    check(
        struct(get_extraction_method(), extract_order_number()),
        cases,
        column="order_ref",
    )


def test_parses_only_valid_dates_in_exact_format(check):
    invalid = [
        "2023/02/29",
        "2024/1/05",
        "2024-01-05",
        "2024/01/05\n",
        "2024/01/05 08",
        "0000/01/01",
        "",
        None,
    ]
    check(
        dates.parse_date("value"),
        {" 2024/02/29 ": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    check(
        dates.parse_date("value", "dd.MM.yyyy"),
        {"05.01.2024": date(2024, 1, 5), "05x01x2024": None},
    )


def test_parses_only_valid_times_in_exact_format(check):
    invalid = ["24:00:00", "09:60:00", "9:30:00", "09:30", "noon", None]
    check(
        dates.second_of_day("value"),
        {"00:00:00": 0, "23:59:59": 86399} | dict.fromkeys(invalid),
    )


def test_parse_amount_returns_exact_decimal_or_null(check):
    valid = {
        "$ 1,234.50": Decimal("1234.50"),
        "-7": Decimal(-7),
        "9" * 15 + ".99": Decimal("9" * 15 + ".99"),
    }
    check(
        text.parse_amount("value"),
        valid | dict.fromkeys(["1.234", "1.", "9" * 16, "1e3", "", None]),
    )


def test_templates_render_null_as_empty_string(check):
    check(text.fill_template("100% [{value}]"), {"a": "100% [a]", None: "100% []"})


def test_tax_id_base_drops_dots_and_check_digit(check):
    check(
        extract_tax_id_base("value"),
        {"900.123.456-7": "900123456", "0900-1-2": "0900", "-1": "", None: None},
    )


def test_normalize_name_matches_unicode_decomposition_for_every_character(check):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    names = [
        characters[start : start + 5000] for start in range(0, len(characters), 5000)
    ]
    expected = {
        name: re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name).lower())
        for name in names
    }
    check(normalize_name("value"), expected)


def test_local_times_are_preserved_in_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    gap_ts = datetime(2024, 3, 10, 2, 30, 15, 250)
    df = spark.range(1).select(
        dates.local_time_literal(gap_ts).alias("moment"),
        lit(gap_ts.date()).alias("day"),
    )
    result = df.select(
        "moment",
        dates.combine_date_and_time("day", time(2, 30, 15, 250)),
        dates.format_local_time("moment"),
    )
    assert tuple(result.first()) == (gap_ts, gap_ts, "03/10/2024 02:30:15")


@pytest.mark.parametrize(
    ("window", "start", "end"),
    [
        (DateWindow(days=-30), date(2025, 3, 1), date(2025, 3, 31)),
        (DateWindow(days=-30, end_days=-1), date(2025, 2, 28), date(2025, 3, 30)),
        (DateWindow(months=-1, years=-1), date(2024, 2, 28), date(2025, 3, 31)),
        (DateWindow(months=-13), date(2024, 2, 29), date(2025, 3, 31)),
        (DateWindow(days=-2, months=-1), date(2025, 2, 28), date(2025, 3, 31)),
    ],
)
def test_windows_apply_days_then_months_then_years(spark, window, start, end):
    run_date = date(2025, 3, 31)
    assert tuple(
        spark.range(1).select(window.start(run_date), window.end(run_date)).first()
    ) == (start, end)


def test_subtract_months_clamps_day_and_crosses_year_boundary():
    assert dates.subtract_months(date(2024, 3, 31), 1) == date(2024, 2, 29)
    assert dates.subtract_months(date(2024, 1, 15), 1) == date(2023, 12, 15)


def test_first_row_by_selects_latest_and_sorts_nulls_last(spark):
    rows = [
        (at(0), "a", "a"),
        (at(1), None, "a"),
        (at(1), "b", None),
        (at(1), "b", "z"),
        (at(1), "c", "a"),
    ]
    result = make_df(spark, rows, "at timestamp_ntz, x string, y string").agg(
        first_row_by(descending_time_key("at"), "x", "y")
    )
    assert result.toDF("row").select("row.x", "row.y").first() == ("b", "z")


@pytest.mark.parametrize(
    "wrong",
    [
        {"ledger_mode": "merge"},
        {"rejoin_on": "document"},
        {"receipt_cap": 0},
        {"run_ts": at(0).replace(tzinfo=UTC)},
    ],
)
def test_rejects_invalid_run_params(wrong):
    with pytest.raises(ValueError):
        RunParams(**{"run_ts": RUN_PARAMS.run_ts, **wrong})
