"""Landed payment lines: parsing, quarantine, the restartable merge and the stream."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

import support
from paysentry.operators import payments as pay
from paysentry.sources.tables import SCHEMAS, Tables

RX = dt.datetime(2024, 7, 1, 6, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["payment_files"])


def test_parse_checks_in_order(spark):
    # made-up delivered lines, including deliberately malformed cells
    rows = [
        ("f1.csv", 2, " PAY-1 ", "INV-1", "V1", "2024-07-01", " 1234.56 ", "TRUE", RX),
        ("f1.csv", 3, "", "INV-1", "V1", "not a date", "n/a", "maybe", RX),
        ("f1.csv", 4, "PAY-2", None, None, "01/07/2024", "10", "no", RX),
        ("f1.csv", 5, "PAY-3", "INV-3", "V3", "2024-02-30", "10", "0", RX),
        ("f1.csv", 6, "PAY-4", "INV-4", "V4", "2024-07-02", "1,234.56", "1", RX),
        ("f1.csv", 7, "PAY-5", "INV-5", "V5", "", "12345678901.00", "", RX),
        ("f1.csv", 8, "PAY-6", "INV-6", "V6", "2024-07-02", "-5.5", "Yes", RX),
        ("f1.csv", 9, "PAY-7", "INV-7", "V7", "2024-07-02", "5.555", "off", RX),
        ("f1.csv", 10, "PAY-8", "INV-8", "V8", "\t2024-07-03 ", "", "x", RX),
    ]
    got = {r["line_no"]: r for r in pay.parse_payment_lines(_lines(spark, rows)).collect()}
    assert got[2]["error"] is None and got[2]["payment_id"] == "PAY-1" and got[2]["is_disputed"] is True
    assert str(got[2]["amount"]) == "1234.56"
    assert got[3]["error"] == "missing_payment_id"
    assert got[4]["error"] == "bad_payment_date"
    assert got[5]["error"] == "bad_payment_date"
    assert got[6]["error"] == "bad_amount"
    assert got[7]["error"] == "bad_amount" and got[7]["payment_date"] is None
    assert got[8]["error"] is None and str(got[8]["amount"]) == "-5.50" and got[8]["is_disputed"] is True
    assert got[9]["error"] == "bad_amount"
    assert got[10]["error"] == "bad_is_disputed" and got[10]["payment_date"] == dt.date(2024, 7, 3)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, support.data_dir("sf0.001"))
