"""Streamed scores, crash-safe merges, training records and the small rules of features and recall."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from fixtures import edge_case_rows, write_tables
from paysentry.operators import features as feat
from paysentry.operators import payments as pay
from paysentry.plans import anomaly
from paysentry.plans.context import RunContext
from paysentry.sources.tables import SCHEMAS

RX = dt.datetime(2024, 7, 1, 6, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["payment_files"])


@pytest.fixture(scope="module")
def ctx(spark):
    return RunContext(spark, write_tables(spark, tempfile.mkdtemp(prefix="run-scores-"), edge_case_rows()))


def test_the_record_of_a_fit_states_its_own_figures(spark, ctx):
    path = tempfile.mkdtemp(prefix="run-model-")
    model, scored = anomaly.train_anomaly_model(spark, ctx, path)
    record = {r["key"]: r for r in spark.read.parquet(f"{path}/fit_record").collect()}
    assert len(record) == 9 and record["n_samples"]["parameter"] == "6"
    assert json.loads(record["features"]["parameter"])[0] == "amount"
    assert record["n_flagged"]["metric"] == scored.where("flagged").count()
    assert record["cut_off"]["metric"] == model.cutoff


def test_zscore_uses_the_exact_mean(spark):
    rows = [(f"P{i}", "V", dt.date(2024, 1, 1), a and Decimal(a), False, 0, 1.0)
            for i, a in enumerate(["1.00", "1.00", "1.01", None])]
    df = spark.createDataFrame(rows, "payment_id string, vendor_id string, payment_date date, amount decimal(12,2), "
                                     "is_disputed boolean, days_late int, payment_to_invoice_ratio double")
    got = {r["payment_id"]: r for r in feat.payment_features(df).collect()}
    assert got["P0"]["amount_zscore"] == pytest.approx(-0.5773502691896258, abs=1e-9)
    assert (got["P3"]["amount"], got["P3"]["amount_zscore"]) == (0.0, 0.0)


def test_a_dated_load_beats_an_undated_one(spark):
    rows = [("P", None, "V", None, Decimal("1.00"), None, stamp) for stamp in (None, RX)]
    current = pay.current_payments(spark.createDataFrame(rows, SCHEMAS["payments"])).collect()
    assert [(r["loaded_at"], r["replaced"]) for r in current] == [(RX, 1)]


def test_recall_lists_patterns_without_scored_payments(spark):
    scored = spark.createDataFrame([("P1", True), ("P2", False)], "payment_id string, flagged boolean")
    labels = spark.createDataFrame([("P1", "burst"), ("gone", "round")], "payment_id string, planted_pattern string")
    got = {r[0]: tuple(r)[1:] for r in anomaly.pattern_recall(scored, labels).collect()}
    assert got == {"burst": (1, 1, 1.0), "round": (0, 0, None), "none": (1, 0, 0.0)}
