"""Shared inputs are computed once and values aren't shuffled or held twice. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
import tracemalloc
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from fixtures import edge_case_rows, write_tables
from paysentry.operators.payments import current_payments
from paysentry.operators.reports import tier_samples
from paysentry.operators import payments as pay
from paysentry.plans import forecast, monitoring
from paysentry.sources.tables import SCHEMAS


def counted(df, seen):
    """The same rows, with their number added to ``seen`` whenever they are computed."""
    def run(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema)


def test_current_payments_shuffle_each_value_once(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [("P1", "N1", "V1", dt.date(2024, 1, 1), Decimal("-5.25"), True, early),
            ("P1", None, None, None, None, None, late),
            ("P2", "N2", "V2", dt.date(1969, 1, 1), Decimal("9999999999.99"), False, late),
            ("P2", "N2", "V2", dt.date(1969, 1, 1), Decimal("9999999999.99"), None, late)]
    found = current_payments(spark.createDataFrame(rows, SCHEMAS["payments"]))
    assert sorted(tuple(r) for r in found.collect()) == [(*rows[1], 1), (*rows[2], 1)]
    assert found.schema["amount"].dataType == SCHEMAS["payments"]["amount"].dataType
    packed = found._jdf.queryExecution().optimizedPlan().toString().split("min(")[1].split("AS best")[0]
    assert packed.count("vendor_id#") == 2  # whether it is null, and the value


def test_tier_samples_compute_the_scores_once(spark):
    rows = [(f"V{i:02d}", "name", "IT", ("high", "medium", "low")[i % 3], i / 30) for i in range(30)]
    seen = spark.sparkContext.accumulator(0)
    scored = spark.createDataFrame(rows, "vendor_id string, vendor_name string, category string, risk_label string, risk_score double")
    found = tier_samples(counted(scored, seen)).collect()
    assert len(found) == 20 and seen.value == 30


def test_forecast_reads_the_payments_once(spark, scratch, monkeypatch):
    seen, plain = spark.sparkContext.accumulator(0), forecast.with_first_payment
    monkeypatch.setattr(forecast, "with_first_payment", lambda *tables: counted(plain(*tables), seen))
    rows = edge_case_rows()
    forecast.late_payment_forecast(spark, write_tables(spark, scratch, rows)).collect()
    assert seen.value == len(rows["invoices"])


@pytest.mark.parametrize("job", [
                                 monitoring.anomaly_score_drift])
def test_stored_payments_are_reduced_once(spark, scratch, monkeypatch, job):
    seen, plain = spark.sparkContext.accumulator(0), pay.current_payments
    monkeypatch.setattr(pay, "current_payments", lambda payments: counted(plain(payments), seen))
    rows = edge_case_rows()
    job(spark, write_tables(spark, scratch, rows)).collect()
    assert seen.value == len({p[0] for p in rows["payments"]})
