"""Planted patterns obey their per-row laws; approximate aggregates stay in bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import support
from paysentry.operators import analytics as an
from paysentry.operators import inject as inj
from paysentry.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, support.data_dir("sf0.01"))


def _payable(t):
    return inj.payable_invoices(t.invoices).toPandas().set_index("invoice_id")


def test_velocity_spike_laws(t):
    df = inj.inject_velocity_spike(t.invoices).toPandas()
    pay = _payable(t)
    assert df["payment_id"].is_unique and (df["payment_id"] == "SPK-" + df["invoice_id"]).all()
    assert df["vendor_id"].nunique() <= 15
    per = df.groupby("vendor_id")
    assert (per["payment_date"].nunique() == 1).all()
    assert (per.size() <= 12).all()
    for v, g in per:
        n_payable = (pay["vendor_id"] == v).sum()
        assert n_payable >= 10 and len(g) == min(12, n_payable)
    assert df["invoice_id"].isin(pay.index).all()
    assert (df["payment_date"] >= dt.date(2023, 6, 1)).all() and (df["payment_date"] <= dt.date(2024, 3, 31)).all()
    assert (~df["is_disputed"]).all() and (df["planted_pattern"] == "velocity_spike").all()
    assert (df["amount"] == pay.loc[df["invoice_id"], "amount"].to_numpy()).all()


def test_round_number_laws(t):
    df = inj.inject_round_number(t.invoices).toPandas()
    pay = _payable(t)
    assert len(df) == min(180, len(pay.dropna(subset=["due_date"])))
    amt = df["amount"].astype(float)
    assert ((amt % 1000) == 0).all() and (amt >= 50000).all() and (amt <= 500000).all()
    lag = (df["payment_date"] - pay.loc[df["invoice_id"], "due_date"].to_numpy()).map(lambda x: x.days)
    assert lag.between(0, 5).all()


def test_burst_laws(t):
    df = inj.inject_burst(t.invoices).toPandas()
    for _v, g in df.groupby("vendor_id"):
        assert len(g) == 5 and g["invoice_id"].is_unique
        assert (max(g["payment_date"]) - min(g["payment_date"])).days <= 2
    assert (df["payment_date"] >= dt.date(2024, 1, 1)).all() and (df["payment_date"] <= dt.date(2024, 6, 2)).all()


def test_injection_depends_only_on_seed_and_keys(t):
    a = sorted(map(tuple, inj.inject_velocity_spike(t.invoices, seed=5).collect()))
    b = sorted(map(tuple, inj.inject_velocity_spike(t.invoices.repartition(7).orderBy(F.rand(1)), seed=5).collect()))
    assert a == b
    c = sorted(map(tuple, inj.inject_velocity_spike(t.invoices, seed=6).collect()))
    assert a != c


def test_approx_distinct_error_bound(spark, t):
    from paysentry.operators.payments import current_payments

    cur = current_payments(t.payments)
    est = an.approx_distinct_invoices(cur).toPandas().set_index("vendor_id")
    exact = (cur.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
             .agg(F.countDistinct("invoice_id").alias("x")).toPandas().set_index("vendor_id"))
    rel = ((est["invoices_est"] - exact["x"]).abs() / exact["x"].clip(lower=1))
    assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95


def test_approx_quantiles_rank_bound(spark, t):
    from paysentry.operators.payments import current_payments

    cur = current_payments(t.payments)
    q = an.approx_amount_quantiles(cur).toPandas().set_index("vendor_id")
    amounts = cur.where("vendor_id IS NOT NULL AND amount IS NOT NULL").select("vendor_id", "amount").toPandas()
    for v, g in amounts.groupby("vendor_id"):
        vals = sorted(g["amount"])
        n = len(vals)
        assert q.loc[v, "n_payments"] == n
        for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            target = max(1, -(-int(p * n * 1000) // 1000))
            got = q.loc[v, col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
