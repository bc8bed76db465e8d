"""Hand-computed results on the edge-case tables (as of 2024-06-30)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import edge_case_rows, write_tables
from paysentry.functions import columns as C
from paysentry.operators import analytics as an
from paysentry.operators import features as feat
from paysentry.operators import vendors as ven
from paysentry.plans.context import RunContext

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def ctx(spark):
    folder = tempfile.mkdtemp(prefix="run-edge-")
    write_tables(spark, folder, edge_case_rows())
    return RunContext(spark, folder, as_of=AS_OF)


def test_payment_features(ctx):
    got = {r["payment_id"]: r for r in ctx.payment_features.collect()}
    enr = {r["payment_id"]: r for r in ctx.enriched.collect()}
    expect = {  # days_late, ratio, daily count, z-score
        "Y1": (-5, 1.0, 2, -1.0), "Y2": (-5, 3.0, 2, 1.0), "Y3": (None, None, 1, 0.0),
        "Y4": (40, 1.25, 1, 0.0), "Y5": (50, 1.25, 1, 0.0), "Y6": (-6, None, 1, 0.0)}
    for pid, (late, ratio, daily, z) in expect.items():
        assert enr[pid]["days_late"] == late
        assert enr[pid]["payment_to_invoice_ratio"] == ratio
        assert got[pid]["daily_payment_count"] == daily
        assert got[pid]["amount_zscore"] == pytest.approx(z)
        assert got[pid]["days_late"] == (late or 0)
        assert got[pid]["payment_to_invoice_ratio"] == (1.0 if ratio is None else ratio)


def test_vendor_stats_and_labels(ctx):
    summ = {r["vendor_id"]: r for r in ctx.summary.collect()}
    rules = {r["vendor_id"]: r for r in ctx.rule_scores.collect()}
    stats = {r["vendor_id"]: r for r in ctx.stats.collect()}
    expect = {  # payments, lateness, dispute rate, deviation, recency, ratio, points, label
        "V1": (3, Decimal("-5.00"), Decimal("0.0000"), 1000.0, 10, Decimal("0.6667"), 0, "low"),
        "V2": (2, Decimal("45.00"), Decimal("0.5000"), 0.0, 131, Decimal("0.5000"), 6, "high"),
        "V3": (0, Decimal("0.00"), Decimal("0.0000"), None, 999, Decimal("0.0000"), None, None),
        "V4": (1, Decimal("-6.00"), Decimal("0.0000"), 0.0, 35, Decimal("0.0000"), 0, "low")}
    for v, (n, late, disp, sd, rec, ratio, pts, label) in expect.items():
        s = summ[v]
        assert (s["payment_count"], s["avg_days_late"], s["dispute_rate"]) == (n, late, disp)
        assert (s["days_since_last_payment"], s["po_to_payment_ratio"]) == (rec, ratio)
        assert (rules[v]["rule_points"], rules[v]["risk_label"]) == (pts, label)
        if sd is None:
            assert v not in stats
        else:
            assert stats[v]["stddev_payment_amount"] == pytest.approx(sd)


def _rule(spark, late, disp, rec, tier):
    df = spark.createDataFrame([(Decimal(late), Decimal(disp), rec, tier)],
                               "l decimal(8,2), d decimal(6,4), r int, t string")
    pts = (C.lateness_points(F.col("l")) + C.dispute_points(F.col("d")) + C.recency_points(F.col("r"))
           + C.tier_points(F.col("t")))
    return df.select(pts.alias("p")).first()["p"]


def test_rule_boundaries_take_lower_score(spark):
    assert _rule(spark, "15.00", "0.0400", 90, "B") == 0
    assert _rule(spark, "15.01", "0.0401", 91, "C") == 4
    assert _rule(spark, "30.00", "0.0800", 90, "c") == 2
    assert _rule(spark, "30.01", "0.0801", 90, " C") == 4


def test_anomaly_type_rules(spark):
    rows = [(7, "50000.00"), (8, "1000.00"), (1, "49000.00"), (1, "50000.00"), (1, "50000.01"), (9, "60000.00")]
    df = spark.createDataFrame([(n, Decimal(a)) for n, a in rows], "n bigint, a decimal(12,2)")
    got = [r[0] for r in df.select(C.anomaly_type(F.col("n"), F.col("a"))).collect()]
    assert got == ["round_number", "velocity_spike", "dormant_burst", "round_number", "dormant_burst",
                   "velocity_spike"]


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(41, 40), (-41, 40), (1, 3), (2, 3), (5, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(C.round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("1.03"), Decimal("-1.03"), Decimal("0.33"), Decimal("0.67"), None]


def test_vendor_mentions_pieces(spark):
    scored = spark.createDataFrame(
        [("V1", "Alder-Birch", Decimal("0.1")), ("V2", "Cedar Ltd", Decimal("0.9")),
         ("V3", "Elm-Oak", Decimal("1.0")), ("V4", None, Decimal("1.0"))],
        "vendor_id string, vendor_name string, risk_score decimal(6,4)")
    qs = spark.createDataFrame([("q1", "Who supplies BIRCHWOOD?"), ("q2", "tell me about cedar"),
                                ("q3", "tell me about Cedar Ltd and alder"), ("q4", "elm oak"),
                                ("q5", None), ("q6", "")], "question_id string, question string")
    got = {r["question_id"]: r["vendor_id"] for r in an.vendor_mentions(qs, scored).collect()}
    assert got == {"q1": "V1", "q3": "V2"}


def test_balanced_weights_laws(spark):
    df = spark.createDataFrame([(f"v{i}", lab) for i, lab in enumerate(["low"] * 6 + ["medium"] * 3 + ["high"])]
                               + [("vx", None)], "vendor_id string, risk_label string")
    rows = feat.balanced_weights(df).collect()
    assert len(rows) == 10
    assert sum(r["weight"] for r in rows) == pytest.approx(10)
    for lab in ["low", "medium", "high"]:
        assert sum(r["weight"] for r in rows if r["risk_label"] == lab) == pytest.approx(10 / 3)


def test_keyed_update_is_idempotent(ctx):
    upd = ctx.rule_scores.where(F.col("risk_label").isNotNull()).select("vendor_id", "risk_score", "risk_label")
    once = ven.apply_scores(ctx.summary, upd)
    twice = ven.apply_scores(once, upd)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == ctx.summary.count()


def test_empty_payments_give_empty_outputs(spark, scratch):
    rows = edge_case_rows()
    rows["payments"] = []
    folder = write_tables(spark, scratch, rows)
    c = RunContext(spark, folder, as_of=AS_OF)
    assert c.stats.count() == 0
    assert c.rule_flags.count() == 0
    assert c.rule_scores.where(F.col("risk_label").isNotNull()).count() == 0
    assert c.summary.count() == 4
